"""Choose partition counts and join strategies by input size to limit per-task memory use.

Spark sizes tasks by compressed bytes. Facts compress about 20x, so a task that sorts or hashes all
of its rows needs far more memory than the compressed size suggests. These choices affect
performance only, not results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_COMPRESSION_RATIO = 20
_GROUPED_BYTES_PER_TASK = 2 << 20
_LOOKUP_BYTES_PER_TASK = 32 << 20
# Up to this many partitions, Spark writes shuffle output without buffering the rows in memory.
_STREAMING_PARTITIONS = 200


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition into small partitions ahead of an aggregation on nearly unique ``keys``.

    The aggregation then needs no shuffle of its own, which avoids a hash table of all keys in an
    input split. Spark cannot estimate the size of a join result, so in that case pass a DataFrame
    of similar size as ``like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(
        _estimate_size_bytes(df if like is None else like) // _GROUPED_BYTES_PER_TASK,
        parallelism,
    )
    return df.repartition(min(target_partitions, get_max_partitions(df)), *keys)


def get_max_partitions(df: DataFrame) -> int:
    """Return the maximum partition count that ``repartition_by_size`` uses in this session."""
    return max(_get_shuffle_partitions(df), _STREAMING_PARTITIONS)


def with_lookup_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the smaller, uniquely keyed side to avoid sorting the other.

    A DataFrame within the broadcast threshold is still broadcast. One that is too large to hash
    per partition, or of unknown size, falls back to a sort-merge join, which can spill to disk.
    """
    if df.isStreaming:
        return df
    max_hash_bytes = _get_shuffle_partitions(df) * _LOOKUP_BYTES_PER_TASK
    return (
        df.hint("shuffle_hash")
        if _get_broadcast_threshold(df) < _estimate_size_bytes(df) <= max_hash_bytes
        else df
    )


def is_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` in a join, leaving the other side unshuffled."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size fits the session's broadcast threshold."""
    return _estimate_size_bytes(df) * _COMPRESSION_RATIO <= _get_broadcast_threshold(df)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate, as shown by ``explain("cost")``. Triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
