"""Input split and shuffle partition sizing that keeps tasks small regardless of table size."""

import math
import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

# A reading takes about 8 bytes in Parquet but over 100 during a sort or aggregation, so Spark's
# default 128 MB split would expand to gigabytes.
SPLIT_BYTES = 16 * 2**20

# Ratio of shuffle size to Parquet size for readings, rounded up.
_SHUFFLE_EXPANSION_FACTOR = 4

# Above this limit, an input split would write only a few rows to each shuffle partition.
_MAX_PARTITIONS = 2**15

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Scan files using ``read``, with at most `SPLIT_BYTES` or one row group per task.

    Spark takes the split size from the session that opened the files, so they are opened in a
    clone and ``spark`` is not modified. The session's own limit applies if it is lower.
    """
    return rebind_to_session(
        spark,
        read(
            _clone_session(
                spark, {_SPLIT_SIZE_CONF: _get_capped_bytes(spark, _SPLIT_SIZE_CONF)}
            )
        ),
    )


def get_session_for_size(spark: SparkSession, table_bytes: int) -> SparkSession:
    """Return a session that limits shuffle partitions to about `SPLIT_BYTES` for this table size.

    Spark coalesces small partitions but never splits those of an aggregation or window, so with a
    fixed partition count, task size grows with the table. Returns ``spark`` if it has enough
    shuffle partitions, and otherwise a clone with more. Unlike ``repartition``, this preserves
    partial aggregation before the shuffle. The session's advisory size applies if it is lower.
    """
    target_bytes = _get_capped_bytes(spark, _ADVISORY_PARTITION_SIZE_CONF)
    num_partitions = min(
        math.ceil(table_bytes * _SHUFFLE_EXPANSION_FACTOR / target_bytes),
        _MAX_PARTITIONS,
    )
    if num_partitions <= int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)):
        return spark
    initial_partitions = max(
        num_partitions, int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or 0)
    )
    return _clone_session(
        spark,
        {
            _SHUFFLE_PARTITIONS_CONF: num_partitions,
            _INITIAL_PARTITIONS_CONF: initial_partitions,
            _ADVISORY_PARTITION_SIZE_CONF: target_bytes,
        },
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a file scan from another session so that downstream operations run in ``spark``."""
    # A union inherits the session of its left-hand DataFrame.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def _clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    """Create a session with the settings of ``spark`` and apply ``overrides``."""
    clone = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - clone.conf.getAll.items()),
        *overrides.items(),
    ]:
        clone.conf.set(key, value)
    # PySpark binds `RDD.toDF` to the most recently created or retrieved session.
    SparkSession.getActiveSession()
    return clone


def _get_capped_bytes(spark: SparkSession, conf_key: str) -> int:
    return min(_parse_bytes(spark.conf.get(conf_key)), SPLIT_BYTES)


def _parse_bytes(size: str) -> int:
    """Convert a size string such as ``4096``, ``64k`` or ``128MB`` to a byte count."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
