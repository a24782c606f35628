"""Scratch tables, stored in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.filesystem import TemporaryFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that all executors can access. It is deleted on application exit."""
    return TemporaryFolder(spark, _get_shared_folder(spark), label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, freezes any partitioning-dependent values, and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    return _materialize_to_parquet(df, create_scratch_folder(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running jobs do not accumulate files."""
    folder = TemporaryFolder(
        df.sparkSession, _get_shared_folder(df.sparkSession), label
    )
    try:
        yield _materialize_to_parquet(df, folder.path)
    finally:
        folder.remove()


def _materialize_to_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tallyhouse-')}"
