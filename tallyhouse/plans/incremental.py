"""Versioned tables of latest figures and industry totals, updated incrementally per batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, least, when

from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.operators.industries import IndustryScheme
from tallyhouse.operators.membership import semi_join
from tallyhouse.operators.metrics import TOTAL_KEY, with_year_and_industry, with_metric
from tallyhouse.operators.restatements import FIGURE_KEY, PRECEDENCE, latest_figures
from tallyhouse.operators.selection import industry_selection
from tallyhouse.schemas import INDUSTRY_TOTAL_SCHEMA, METRICS
from tallyhouse.storage.scratch import materialized
from tallyhouse.storage.versioned import VersionedTable

_FIGURES_SCHEMA = """
    cik bigint, tag string, ddate int, filed int, adsh string, value decimal(28,4), sic int,
    first_filed int, inserted_in bigint, restated_in bigint,
    previous_value decimal(28,4), previous_sic int, previous_adsh string"""
# A batch restates only a few recent years, so a merge can prune all other partitions.
_PERIOD_YEAR_EXPR = "left(ddate, 4)"

_TOTALS_SCHEMA = (
    "year string, industry string, metric string, value decimal(38,4), n_figures bigint"
)


class StoredFigures:
    """Stores the latest figure and first filing date for each company, tag and period end.

    A merge replaces a figure only with one of higher precedence, so merges are idempotent and
    order-independent. When a key's last figure is retracted, it remains as a tombstone row with a
    null value, which is filtered out on read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(
            spark, root, _FIGURES_SCHEMA, FIGURE_KEY, _PERIOD_YEAR_EXPR
        )

    def merge(self, reported: DataFrame) -> int:
        """Upsert ``get_reported_figures`` output, writing only changed keys. Return the version."""
        version = self._table.version() + 1
        incoming = _get_latest_with_first_filed(reported)
        if version == 1:
            return self._table.upsert(self._changes(incoming, version))
        # Materialize to get size statistics, so a small batch joins without shuffling the table.
        with materialized(incoming, "delivery") as staged:
            return self._table.upsert(self._changes(staged, version))

    def retract(self, retracted: DataFrame, remaining: DataFrame) -> int:
        """Reset each ``retracted`` key to its latest ``remaining`` figure, or delete it if none.

        Both inputs come from ``get_reported_figures``. Returns the version.
        """
        version = self._table.version() + 1
        keys = retracted.select(*FIGURE_KEY).distinct()
        replacements = _get_latest_with_first_filed(
            semi_join(remaining, keys, FIGURE_KEY)
        )
        with materialized(
            join_group_summary(keys, replacements, FIGURE_KEY, "left"), "retraction"
        ) as staged:
            return self._table.upsert(self._changes(staged, version, overrule=True))

    def replaced_in(self, version: int) -> DataFrame:
        """Return old and new values of figures that a retraction ``deleted`` or ``reverted``."""
        changes = self._table.changes_after(version - 1).filter(
            col("version") == version
        )
        is_changed = "NOT (value <=> previous_value AND adsh <=> previous_adsh)"
        return changes.filter(
            f"previous_value IS NOT NULL AND {is_changed}"
        ).selectExpr(
            *FIGURE_KEY,
            "previous_value AS old_value",
            "previous_adsh AS old_adsh",
            "value AS new_value",
            "adsh AS new_adsh",
            "IF(value IS NULL, 'deleted', 'reverted') AS action",
        )

    def read(self, since: int = 0) -> DataFrame:
        """Read the current figures, with ``action`` as the change type after version ``since``."""
        action = (
            when(col("inserted_in") > since, "inserted")
            .when(col("restated_in") > since, "updated")
            .otherwise("kept")
        )
        columns = [*FIGURE_KEY, "value", "filed", "adsh", "sic", "first_filed"]
        current = self._table.read().filter(isnotnull("value"))
        return current.select(*columns, action.alias("action"))

    def movements_after(self, version: int) -> DataFrame:
        """Return the changes after ``version`` as signed ``(tag, ddate, sic, value, n)`` deltas.

        Each change adds the new figure and subtracts the one it replaced.
        """
        deltas_expr = """inline(array(
            named_struct('sic', sic, 'value', value, 'n', 1),
            named_struct('sic', previous_sic, 'value', -previous_value, 'n', -1)))"""
        deltas = self._table.changes_after(version).selectExpr(
            "tag", "ddate", deltas_expr
        )
        return deltas.filter(isnotnull("value"))

    def _changes(
        self, incoming: DataFrame, version: int, overrule: bool = False
    ) -> DataFrame:
        """Build upsert rows for keys whose incoming figure takes precedence or was filed earlier.

        With ``overrule``, incoming figures replace the stored ones regardless of precedence.
        """
        precedence_struct = f"struct({', '.join(PRECEDENCE)})"
        stored = self._table.read(keys=incoming).selectExpr(
            *FIGURE_KEY,
            f"{precedence_struct} AS old",
            "first_filed AS old_first_filed",
            "inserted_in",
            "restated_in",
        )
        resolved_columns = {"new": expr(precedence_struct)}
        if not overrule:
            resolved_columns["new"] = greatest(resolved_columns["new"], "old")
            resolved_columns["first_filed"] = least("first_filed", "old_first_filed")
        merged = join_group_summary(incoming, stored, FIGURE_KEY, "left").withColumns(
            resolved_columns
        )
        is_same_report = (
            "(new.filed, new.adsh, new.value) <=> (old.filed, old.adsh, old.value)"
        )
        return merged.filter(
            "NOT (new <=> old AND first_filed <=> old_first_filed)"
        ).selectExpr(
            *FIGURE_KEY,
            "new.*",
            "first_filed",
            f"IF(new.value IS NULL, NULL, coalesce(inserted_in, {version})) AS inserted_in",
            f"IF({is_same_report}, restated_in, {version}) AS restated_in",
            "old.value AS previous_value",
            "old.sic AS previous_sic",
            "old.adsh AS previous_adsh",
        )


class StoredTotals:
    """Stores industry totals and their underlying figures. A store's scheme and metrics are fixed.

    The totals record the version of the figures they reflect. If a refresh is interrupted between
    the two table writes, the next one applies the pending changes exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scheme: IndustryScheme,
        metrics: Mapping[str, str] = METRICS,
    ):
        self.selection = industry_selection(metrics.values())
        self.figures = StoredFigures(spark, f"{root}/figures")
        self._table = VersionedTable(spark, f"{root}/totals", _TOTALS_SCHEMA, TOTAL_KEY)
        self._scheme = scheme
        self._metrics = metrics

    def refresh(self, reported: DataFrame) -> int:
        """Apply new ``get_reported_figures`` output for ``selection``. Return the new version."""
        return self._book(self.figures.merge(reported))

    def retract(self, retracted: DataFrame, remaining: DataFrame) -> int:
        """Run ``StoredFigures.retract`` and update the totals. Return the new version."""
        return self._book(self.figures.retract(retracted, remaining))

    def version(self) -> int:
        """Return the latest published version, or 0 if there is none."""
        return self._table.version()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current totals, or the totals as of ``version``."""
        return self._table.read(version).select(*INDUSTRY_TOTAL_SCHEMA.names)

    def changes_since(self, version: int) -> DataFrame:
        """Return old and new totals with their ``action``: inserted, deleted, updated or kept."""
        old_totals = self.read(version).withColumnRenamed("value", "old_value")
        new_totals = self.read().withColumnRenamed("value", "new_value")
        comparison = (
            old_totals.unionByName(new_totals, allowMissingColumns=True)
            .groupBy(*TOTAL_KEY)
            .agg(
                F.max("old_value").alias("old_value"),
                F.max("new_value").alias("new_value"),
            )
        )
        action = (
            when(isnull("old_value"), "inserted")
            .when(isnull("new_value"), "deleted")
            .when(col("old_value") != col("new_value"), "updated")
            .otherwise("kept")
        )
        return comparison.withColumn("action", action)

    def _book(self, version: int) -> int:
        """Apply pending figure deltas to the totals and publish the result as ``version``."""
        figure_deltas = with_year_and_industry(
            self.figures.movements_after(self.version()), self._scheme
        )
        metric_deltas = with_metric(figure_deltas, self._metrics).selectExpr(
            *TOTAL_KEY, "value", "n"
        )
        current_totals = self._table.read().selectExpr(
            *TOTAL_KEY, "value", "n_figures AS n"
        )
        totals = (
            current_totals.unionByName(metric_deltas)
            .groupBy(*TOTAL_KEY)
            .agg(F.sum("value").alias("value"), F.sum("n").alias("n_figures"))
        )
        self._table.replace(totals.filter("n_figures > 0"), version)
        return version


def _get_latest_with_first_filed(reported: DataFrame) -> DataFrame:
    """Return the latest figures with their ``first_filed`` date.

    Figures for the same company and period end share most column values, so they compress far
    better in the same shuffle partition. Each such group is one statement and its restatements.
    """
    repartitioned = reported.repartition("cik", "ddate")
    return latest_figures(repartitioned, F.min("filed").alias("first_filed"))
