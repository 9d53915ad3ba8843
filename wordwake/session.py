"""SparkSession setup for the CLI, tests and notebooks.

The library itself works with any session and does not modify its SQL configuration.
"""

from pyspark.sql import SparkSession

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints from earlier loop iterations once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression adds a sizeable fraction of a second per batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each sort and aggregate in a task first zeroes a memory page (up to 64 MiB by default), even for small batches.
    "spark.buffer.pageSize": "2m",
    # A batch generates more classes than the default codegen cache holds, and an isolated stream recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Totals with no TTL outgrow the heap, so store streaming state on disk.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving the master and SQL settings passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wordwake").config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
