"""Compute exact row positions within groups that are too large for one task.

A window function sends each group to a single task. These operators instead range-partition the
rows into similarly sized slices, regardless of group boundaries, and combine only per-slice
summaries across each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.grouping import join_group_summary
from tallyhouse.storage.scratch import materialize


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort by ``order_by``, adding ``slice`` and ``serial`` columns.

    ``slice`` is the partition ID, which is non-decreasing in sort order, and ``serial`` is
    consecutive within a slice. Partition boundaries are sampled and can differ between
    evaluations, so the result is materialized.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols), "slices")


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, plus ``group_size`` and ``slice``.

    ``order_by`` should be unique within a group, which also lets tied values span partitions.
    """
    sliced = with_range_slices(df, [*keys, *order_by])
    slice_stats = sliced.groupBy(*keys, "slice").agg(
        count("*").alias("n_rows"), F.min("serial").alias("first_serial")
    )
    group_window = Window.partitionBy(*keys)
    n_preceding = F.sum("n_rows").over(group_window.orderBy("slice")) - col("n_rows")
    offsets = slice_stats.select(
        *keys,
        "slice",
        (n_preceding - col("first_serial") + 1).alias("shift"),
        F.sum("n_rows").over(group_window).alias("group_size"),
    )
    joined = join_group_summary(sliced, offsets, [*keys, "slice"])
    return joined.withColumn("position", col("serial") + col("shift")).drop(
        "serial", "shift"
    )


def with_cumulative_count(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``group_size`` and ``n_at_most``, the count of group rows with a value <= this row's.

    The count includes all rows in earlier slices, rows in the current slice up to this value, and
    any ties at the start of later slices. ``value_col`` must be numeric and non-null.
    """
    sliced = with_range_slices(df, [*keys, value_col, *tiebreakers])
    last_serial_at_min = F.max(struct(-col(value_col), "serial"))["serial"]
    slice_stats = sliced.groupBy(*keys, "slice").agg(
        count("*").alias("n_rows"),
        F.min(value_col).alias("head"),
        (last_serial_at_min - F.min("serial") + 1).alias("head_rows"),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("slice")
    n_remaining_ties = F.sum("head_rows").over(
        Window.partitionBy(*keys, "head").orderBy(desc("slice"))
    )
    offsets = slice_stats.withColumn("head_rows", n_remaining_ties).select(
        *keys,
        "slice",
        F.sum("n_rows").over(group_window).alias("group_size"),
        (F.sum("n_rows").over(ordered_window) - col("n_rows")).alias("n_before"),
        lead(struct("head", "head_rows")).over(ordered_window).alias("next"),
    )
    local_count = count("*").over(Window.partitionBy(*keys, "slice").orderBy(value_col))
    n_later_ties = when(
        col(value_col) == col("next.head"), col("next.head_rows")
    ).otherwise(0)
    joined = join_group_summary(
        sliced.withColumn("n_here", local_count), offsets, [*keys, "slice"]
    )
    n_at_most = col("n_before") + col("n_here") + n_later_ties
    return joined.select(*df.columns, "group_size", n_at_most.alias("n_at_most"))


def number_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_col: str,
    *aggregates: Column
) -> DataFrame:
    """Number the runs of consecutive rows with the same ``state_col`` value (gaps and islands).

    ``run_no`` starts at 1 in each group. A run that spans multiple slices produces one row per
    slice, each with its own ``aggregates``.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy("serial")
    state = struct(state_col)
    partial_runs = (
        with_range_slices(df, [*keys, *order_by])
        .withColumn(
            "changes",
            count_if(lag(state).over(slice_window) != state).over(slice_window),
        )
        .groupBy(*keys, "slice", "changes", state_col)
        .agg(*aggregates)
    )
    slice_stats = partial_runs.groupBy(*keys, "slice").agg(
        min_by(state, "changes").alias("opening"),
        max_by(state, "changes").alias("closing"),
        F.max("changes").alias("n_changes"),
    )
    group_window = Window.partitionBy(*keys).orderBy("slice")
    is_new_run = ~lag("closing").over(group_window).eqNullSafe(col("opening"))
    cumulative_runs = F.sum(is_new_run.cast("int") + col("n_changes")).over(
        group_window
    )
    offsets = slice_stats.select(
        *keys, "slice", (cumulative_runs - col("n_changes")).alias("first_run")
    )
    numbered = join_group_summary(partial_runs, offsets, [*keys, "slice"]).withColumn(
        "run_no", col("first_run") + col("changes")
    )
    return numbered.drop("slice", "changes", "first_run")
