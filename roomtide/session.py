"""SparkSession setup with recommended defaults. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Only affects how timestamps are displayed; results do not depend on it.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A reading compresses to a few bytes, so even a 512 KB split justifies a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets streaming jobs reuse compiled code instead of each getting its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Keep streaming state off-heap, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return additional settings for non-interactive runs in local mode on a local disk."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Listing local files on the driver is faster than launching tasks to list them.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # On a local disk, the default manager spawns several processes for every file it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }


def build_session(
    name: str = "roomtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit --conf`` override `DEFAULTS`."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    current_conf = spark.conf.getAll
    for key, value in DEFAULTS.items():
        if key not in current_conf:
            spark.conf.set(key, value)
    return spark
