"""Structured Streaming readers for new files in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark skips files over a week older than the newest, which could drop copied files.
_MAX_FILE_AGE = "36500d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, max_files_per_trigger: int | None
) -> DataStreamReader:
    """Create a stream reader for all new files, optionally limiting the files per micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def stream_new_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``(location, n_bytes)`` for new non-empty files under a path without opening them."""
    reader = create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, max_files_per_trigger
    ).format("binaryFile")
    files = reader.load(path, recursiveFileLookup=True)
    return files.selectExpr("path AS location", "length AS n_bytes")
