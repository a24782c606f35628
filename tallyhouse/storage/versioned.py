"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.operators.grouping import join_group_summary, max_per_key
from tallyhouse.operators.membership import semi_join, anti_join
from tallyhouse.storage.filesystem import Folder

# Commit kinds: upserted rows, a compaction of some partitions, or a full table snapshot.
_CHANGES = "changes"
_FOLD = "fold"
_SNAPSHOT = "snapshot"


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame for an unwritten table. The optimizer can eliminate joins to it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class _Commit(NamedTuple):
    version: int
    kind: str
    name: str


class VersionedTable:
    """A table where each write adds a folder in ``data/``, committed by a marker in ``commits/``.

    Files are never overwritten or deleted, so an interrupted write leaves the table unchanged and
    concurrent readers are unaffected. ``partition_expr`` is a low-cardinality integer SQL
    expression over the key. A lookup reads only the partitions containing its keys. To keep reads
    fast, each partition is compacted independently after ``max_change_sets`` upserts to it. Only
    one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        partition_expr: str = "0",
        max_change_sets: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._schema = StructType.fromDDL(f"{schema}, version bigint")
        self._key = list(key)
        self._partition = f"coalesce(int({partition_expr}), -1) AS part"
        self._max_change_sets = max_change_sets
        self._listed: dict[_Commit, list[str]] = {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=0)

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, with the ``version`` that wrote it.

        ``version`` reads the table as of that version. ``keys`` filters it to the matching keys
        before row versions are compared.
        """
        live_folders = self._live_folders(version)
        if keys is None or not live_folders:
            return self._merged(live_folders.values())
        key_partitions = keys.selectExpr(self._partition).distinct().collect()
        return self._merged(
            (live_folders[f"part={row.part}"] for row in key_partitions), keys
        )

    def changes_after(self, version: int) -> DataFrame:
        """Return all rows upserted after ``version``; a key appears once per change."""
        commits = (
            c for c in self._commits() if c.kind == _CHANGES and c.version > version
        )
        return self._rows(
            [folder for commit in commits for folder in self._folders_of(commit)]
        )

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df``, which must have unique keys, and return the new version."""
        version = self.version() + 1
        self._commit(df.withColumn("version", lit(version)), version, _CHANGES)
        histories = self._live_folders(version).values()
        if to_compact := [
            folders for folders in histories if len(folders) > self._max_change_sets
        ]:
            self._commit(self._merged(to_compact), version, _FOLD)
        return version

    def replace(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as a full snapshot at ``version``, which must exceed the current one."""
        self._commit(df.withColumn("version", lit(version)), version, _SNAPSHOT)

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        name = f"{version:010d}-{kind}-{uuid4().hex}"
        cast_exprs = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in self._schema
        )
        partitioned_df = df.selectExpr(*cast_exprs, self._partition).hint(
            "rebalance", "part"
        )
        partitioned_df.write.parquet(self._folder / f"data/{name}", partitionBy="part")
        self._folder.mark(f"commits/{name}")

    def _commits(self) -> list[_Commit]:
        """List commits in order; a compaction sorts after the upsert with the same version."""
        names = (
            marker.removeprefix("commits/")
            for marker in self._folder.find("commits/[0-9]*")
        )
        return sorted(
            _Commit(int(name.split("-")[0]), name.split("-")[1], name) for name in names
        )

    def _folders_of(self, commit: _Commit) -> list[str]:
        """List a commit's partition folders. Commits are immutable, so the listing is cached."""
        if commit not in self._listed:
            self._listed[commit] = self._folder.find(f"data/{commit.name}/part=*")
        return self._listed[commit]

    def _live_folders(self, version: int | None) -> dict[str, list[str]]:
        """Map each partition to its latest base folder and later deltas, as of ``version``."""
        commits = [
            c for c in self._commits() if version is None or c.version <= version
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT),
            default=0,
        )
        live_folders = defaultdict(list)
        for commit in commits[start:]:
            for folder in self._folders_of(commit):
                history = live_folders[folder.rpartition("/")[2]]
                if commit.kind == _FOLD:
                    history.clear()
                history.append(folder)
        return live_folders

    def _merged(
        self, histories: Iterable[list[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        histories = [history for history in histories if history]
        max_history_length = max(map(len, histories), default=0)

        def read_folders(folders: Sequence[str]) -> DataFrame:
            df = self._rows(folders)
            return df if keys is None else semi_join(df, keys, self._key)

        # Only the small deltas are deduplicated by version; the base rows skip that step.
        base_df = read_folders([history[0] for history in histories])
        if max_history_length <= 1:
            return base_df
        delta_df = read_folders(
            [folder for history in histories for folder in history[1:]]
        )
        if keys is None:
            unchanged_df = anti_join(base_df, delta_df, self._key)
        else:
            unchanged_df = join_group_summary(base_df, delta_df, self._key, "left_anti")
        if max_history_length > 2:
            value_columns = [
                name for name in self._schema.names[:-1] if name not in self._key
            ]
            delta_df = max_per_key(delta_df, self._key, ["version", *value_columns])
        return unchanged_df.unionByName(delta_df)

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return no_rows(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder / f for f in folders)
        )
