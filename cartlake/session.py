"""Spark session settings that the jobs rely on."""

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Exceptions raised when Spark rejects a read or write, or when one of its tasks fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Results depend on these, so they are always applied.
REQUIRED_SETTINGS = {
    # All dates and months in the warehouse are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Accept JSON with duplicate keys and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams with multiple watermarks advance with the slowest one.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}

# These only affect performance and memory. They are applied unless already set on the session.
TUNING_SETTINGS = {
    # Split skewed join partitions aggressively, even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each stream runs in a cloned session. With isolation, each would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Unlike legacy INT96, this encoding has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use RocksDB because two days of streaming state do not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job that writes a dozen tables generates far more than the default of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Without its native library, Hadoop spawns a process for every local file it creates. Disabling
# checksum files halves the number of processes.
LOCAL_STARTUP_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"
}


def build_session(
    app_name: str = "cartlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a configured SparkSession. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and _is_local(master):
        builder = builder.config(map=LOCAL_STARTUP_SETTINGS)
    return configure_session(builder.config(map=dict(settings or {})).getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply required and tuning settings. ``TableFolder`` and ``Warehouse`` call this automatically."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (TUNING_SETTINGS | _single_machine_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def _single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings for full parallelism on small data and fast file listing and renames."""
    if not _is_local(spark.sparkContext.master):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
    }
