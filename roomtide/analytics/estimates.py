"""Sketches and sampling for approximate analytics with known error bounds and low memory use."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_arrays,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from roomtide.functions.clock import event_date
from roomtide.functions.summaries import count_readings
from roomtide.schemas import READING
from roomtide.sources.scratch import store

# 16,384 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# At most 50 KB per sketch, and a rank error below 0.15% with 99% confidence.
_KLL_SIZE = 2000

TUNING_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def build_device_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of device IDs per building and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    device_hash = xxhash64("device_id").alias("device")
    return (
        readings.groupBy("building", event_date(), device_hash)
        .agg(count_readings())
        .groupBy("building", "event_date")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_agg("device", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per building and day, with subtotals and a grand total.

    Uses only the output of `build_device_sketches`. A null building or date marks a total over
    that dimension.
    """
    return sketches.cube("building", "event_date").agg(
        F.sum("readings").alias("readings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("devices"),
    )


def estimate_value_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = TUNING_PERCENTS
) -> DataFrame:
    """Estimate value quantiles for each sensor type, per building and overall (null building).

    Each reading is added only to its building's KLL sketch. These are merged for the overall rows.
    """
    fractions = lit([percentile / 100 for percentile in percentiles])
    estimates = kll_sketch_get_quantile_double("sketch", fractions)
    by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        readings.groupBy("type", "building")
        .agg(
            count_readings(), kll_sketch_agg_double("value", _KLL_SIZE).alias("sketch")
        )
        .groupingSets([["type", "building"], ["type"]], "type", "building")
        .agg(
            F.sum("readings").alias("readings"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select("*", explode(by_percentile).alias("percent", "estimate"))
        .select("type", "building", "percent", "readings", "estimate")
    )


def find_heavy_hitter_devices(
    records: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the devices that sent at least ``min_share`` of all records, with exact counts.

    A Misra-Gries summary with ``2 / min_share`` counters is guaranteed to include all of them. A
    second pass counts those candidates and combines all other devices into one group, so neither
    pass keeps state for every device in the fleet.
    """
    device_ids = records.select("device_id").dropna()
    (candidates,) = device_ids.freqItems(["device_id"], min_share / 2).first()
    candidate_id = when(col("device_id").isin(candidates), col("device_id"))
    counts = device_ids.groupBy(candidate_id.alias("device_id")).agg(
        count("*").alias("records")
    )
    share = col("records") / col("total_records")
    return (
        counts.withColumn("total_records", F.sum("records").over(Window.partitionBy()))
        .filter(share >= min_share)
        .dropna(subset=["device_id"])
    )


def stratified_sample(
    readings: DataFrame,
    id_col: str,
    strata: Sequence[str] = ("building", "type"),
    size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` readings per stratum (all if fewer) and add a sampling ``weight``.

    ``id_col`` must uniquely identify each row, including duplicate readings. The rows with the
    lowest ID hashes are selected, so the sample does not depend on partitioning or row order. Only
    rows within a hash threshold are ranked, about twice ``size`` per stratum. If any stratum has
    too few candidates, the threshold is raised, so the result always matches a full ranking.
    """
    strata = list(strata)
    row_hash = xxhash64(lit(seed), id_col)
    stratum_sizes = store(
        readings.groupBy(*strata).agg(count("*").alias("stratum_size")).dropna()
    )
    sample_size = least("stratum_size", lit(size))
    (target_count,) = stratum_sizes.select(zeroifnull(F.sum(sample_size))).first()
    rank = row_number().over(Window.partitionBy(*strata).orderBy(row_hash))
    expected_rank = (row_hash / 2.0**64 + 0.5) * col("stratum_size")
    threshold = 2 * size + 30
    while True:
        candidates = store(
            readings.join(stratum_sizes, strata).filter(expected_rank <= threshold)
        )
        sampled_count = zeroifnull(F.sum(least("count", lit(size))))
        if (
            candidates.groupBy(*strata).count().select(sampled_count).first()[0]
            >= target_count
        ):
            break
        threshold *= 4
    sampled = candidates.withColumn("place", rank).filter(col("place") <= size)
    weight = col("stratum_size") / sample_size
    return sampled.select(*READING.names, "stratum_size", weight.alias("weight"))
