"""Spark session tuning for these jobs. None of the settings affect results."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one folder per quarter, listing on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A staging area may have one folder per download; cap parallelism so each task lists many.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Reports share their initial stages, so a larger cache lets them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Splitting a skewed join partition is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB so a quarter's streaming state does not have to fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session_builder() -> SparkSession.Builder:
    """Return a session builder with ``SPARK_CONF``. The deployment sets master and resources."""
    return SparkSession.builder.appName("tallyhouse").config(map=SPARK_CONF)
