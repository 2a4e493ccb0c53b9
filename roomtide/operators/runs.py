"""Detection of runs of consecutive points with the same state (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, when

from roomtide.functions.clock import DAY, period_index, seconds_between


def find_runs(
    points: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str],
    *,
    max_pause_s: int | None = None,
    greatest: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of a group's consecutive points with equal, non-null state.

    ``points`` must have one row per group and ``event_time``. A gap longer than ``max_pause_s`` also
    ends a run. The result has ``keys``, ``state_cols``, ``started_at``, ``ended_at``, ``points``, the
    maximum of each ``greatest`` column, and ``next_at``: the time of the point after the run, or
    null for a group's last run. Only runs that satisfy the ``keep`` predicate are returned; it must
    not reference ``next_at``.

    Runs are first found within each day, so a window partition holds at most one day of a group.
    Only a day's first and last runs can cross a day boundary, so only those are merged afterwards.
    """
    keep = lit(True) if keep is None else keep
    partial_runs = points.select(
        *keys,
        *state_cols,
        *greatest,
        period_index("event_time", DAY).alias("_day"),
        col("event_time").alias("started_at"),
        col("event_time").alias("ended_at"),
        lit(1).alias("points"),
        lit(None).cast("timestamp").alias("next_at"),
    )
    partition_cols = [*keys, "_day"]
    daily_runs = _merge_partial_runs(
        partial_runs, partition_cols, state_cols, max_pause_s, greatest, keep
    )
    is_boundary = (col("_run") == 1) | col("next_at").isNull()
    candidates = daily_runs.filter(is_boundary | keep).withColumn(
        "_day", when(~is_boundary, col("_day"))
    )
    runs = _merge_partial_runs(
        candidates, partition_cols, state_cols, max_pause_s, greatest, keep
    )
    return runs.filter(keep).drop("_day", "_run")


def _merge_partial_runs(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    state_cols: Sequence[str],
    max_pause_s: int | None,
    greatest: Sequence[str],
    keep: Column,
) -> DataFrame:
    """Merge each partial run that has a null ``next_at`` with the next one in its partition.

    Runs merge only if their states match and the gap is within ``max_pause_s``, when set.
    """
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    continues_run = lag("next_at").over(window).isNull()
    next_state_differs = lit(False)
    for name in state_cols:
        continues_run &= lag(name).over(window) == col(name)
        next_state_differs |= lead(name).over(window) != col(name)
    if max_pause_s is not None:
        continues_run &= (
            seconds_between(lag("ended_at").over(window), "started_at") <= max_pause_s
        )
    flagged = partial_runs.withColumns(
        {
            "_opens": when(continues_run, 0).otherwise(1),
            "_alone": coalesce(~continues_run & next_state_differs, lit(False)),
            "_next_at": coalesce("next_at", lead("started_at").over(window)),
        }
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # When the state changes often, most partial runs are already complete and can be filtered early.
    return (
        flagged.filter(~col("_alone") | keep)
        .withColumn("_run", F.sum("_opens").over(running_window))
        .groupBy(*partition_cols, "_run", *state_cols)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
            max_by("_next_at", "started_at").alias("next_at"),
            *(F.max(name).alias(name) for name in greatest),
        )
    )
