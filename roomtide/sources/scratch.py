"""Intermediate tables in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roomtide.sources.storage import Location

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    configured = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roomtide-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return Location(spark, get_shared_folder(spark)).make_temporary_folder("roomtide")


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, by default in a scratch folder, and read them back.

    This truncates lineage, and the result survives executor loss. Fails if ``path`` exists.

    Materialize an aggregate before joining it to data that may be skewed. Spark then broadcasts it
    if its files are small, and otherwise applies skew join optimization, which is not possible
    while one side of the join is still an aggregation.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_folder(spark)}/table"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
