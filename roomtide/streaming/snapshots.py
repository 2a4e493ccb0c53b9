"""Auditing of ingestion jobs using successive snapshots of an append-only table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from roomtide.functions.summaries import count_readings


def assign_run_numbers(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Label each row with the ``run_no`` that appended it, given a snapshot taken after each run.

    A row belongs to a run if it was ingested after all rows in the earlier snapshots.
    """
    run_dfs, is_new = [], lit(True)
    for run_no, snapshot in enumerate(snapshots, start=1):
        run_dfs.append(snapshot.filter(is_new).select(lit(run_no).alias("run_no"), "*"))
        (latest_us,) = snapshot.select(unix_micros(F.max("ingest_time"))).first()
        if latest_us is not None:
            is_new = col("ingest_time") > timestamp_micros(lit(latest_us))
    return reduce(DataFrame.union, run_dfs)


def audit_snapshots(
    snapshots: Sequence[DataFrame], final_snapshot: DataFrame
) -> DataFrame:
    """Count the batches, readings and partially visible batches in each snapshot.

    A batch is identified by its ``ingest_time``, and its expected size comes from the later
    ``final_snapshot``. ``torn_batches`` is 0 unless a reader bypassed the table's commit log.

    Sizes are matched with a window, as a join would broadcast them at one memory page per table.
    """
    tagged_snapshots = (
        snapshot.select(lit(read_no).cast("long").alias("read_no"), "ingest_time")
        for read_no, snapshot in enumerate(
            [final_snapshot.dropna(subset="ingest_time"), *snapshots]
        )
    )
    batch_sizes = (
        reduce(DataFrame.union, tagged_snapshots)
        .groupBy("read_no", "ingest_time")
        .agg(count_readings())
    )
    is_final = col("read_no") == 0
    expected_size = F.max(when(is_final, col("readings"))).over(
        Window.partitionBy("ingest_time")
    )
    read_numbers = final_snapshot.sparkSession.range(
        1, len(snapshots) + 1, numPartitions=1
    ).toDF("read_no")
    return (
        batch_sizes.withColumn("whole", expected_size)
        .filter(~is_final)
        .unionByName(read_numbers, allowMissingColumns=True)
        .groupBy("read_no")
        .agg(
            count("ingest_time").alias("batches"),
            zeroifnull(F.sum("readings")).alias("readings"),
            count_if(~col("readings").eqNullSafe(col("whole"))).alias("torn_batches"),
        )
    )
