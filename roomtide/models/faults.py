"""Supervised fault detection per device-day, trained on technicians' labels."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    least,
    lit,
    median,
    nanvl,
    try_divide,
)

from roomtide.analytics.incidents import deviation_from_peers
from roomtide.analytics.series import to_points
from roomtide.functions.clock import event_date
from roomtide.schemas import FAULT_LABEL, SERIES_KEYS
from roomtide.sources.scratch import store

_DEVICE_DAY_KEYS = ["device_id", "event_date"]

# Minimum number of points per sensor and day for its features to be meaningful.
_MIN_POINTS = 4

# Sensor types without a valid range may have values large enough to overflow a feature.
_MAX_FEATURE_VALUE = 1e12


def score_faulty_days(
    readings: DataFrame, labels: DataFrame, cutoff: date, seed: int = 0
) -> DataFrame:
    """Train on labels before ``cutoff`` and give each remaining label a ``score`` in [0, 1].

    A random forest scores each device-day using `compute_fault_features`. Test labels are passed
    through for evaluation and do not affect the model. If the training set is empty or has only
    one class, no model is fitted and every day gets the Laplace-smoothed fault rate.
    """
    labels = labels.dropna(subset=_DEVICE_DAY_KEYS)
    daily_features = compute_fault_features(readings, labels.select("device_id"))
    feature_columns = [
        _as_feature(name)
        for name in daily_features.columns
        if name not in _DEVICE_DAY_KEYS
    ]
    examples = store(
        labels.join(daily_features, _DEVICE_DAY_KEYS, "left").select(
            *FAULT_LABEL.names, array(*feature_columns).alias("features")
        )
    ).withColumn("features", array_to_vector(col("features")))

    is_training = col("event_date") < lit(cutoff)
    train_df = examples.filter(is_training & col("faulty").isNotNull())
    label_count, faulty_count = train_df.select(count("*"), count_if("faulty")).first()
    test_df = examples.filter(~is_training)
    if faulty_count in (0, label_count):
        return test_df.select(
            *FAULT_LABEL.names,
            lit((faulty_count + 1) / (label_count + 2)).alias("score")
        )

    # With 0/1 labels, a regression forest predicts the fault rate among similar days.
    forest = RandomForestRegressor(
        predictionCol="score", numTrees=40, maxDepth=5, seed=seed
    )
    model = forest.fit(train_df.withColumn("label", col("faulty").cast("double")))
    return model.transform(test_df).select(*FAULT_LABEL.names, "score")


def _as_feature(column_name: str) -> Column:
    """Cap a feature and impute null or NaN with -1, a sentinel below every valid value."""
    imputed = coalesce(nanvl(column_name, lit(None)), lit(-1.0))
    return least(imputed, lit(_MAX_FEATURE_VALUE))


def compute_fault_features(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute daily features for ``devices`` that indicate stuck, noisy, spiking or offset sensors.

    Features are computed per sensor type and made unitless using that sensor's own baseline. Each
    device takes the maximum across its types. Other devices are used only as peers.
    """
    series_day_keys = [*SERIES_KEYS, "event_date"]
    day_window = Window.partitionBy(*series_day_keys).orderBy("event_time")
    value = col("value")
    prev_value = lag(value).over(day_window)
    next_value = lead(value).over(day_window)
    daily_stats = (
        to_points(readings.join(devices, "device_id", "left_semi"))
        .select("*", event_date())
        .withColumns(
            {
                "repeats": value == prev_value,
                "kink": F.abs(value - (prev_value + next_value) / 2),
            }
        )
        .groupBy(*series_day_keys)
        .agg(
            count("*").alias("points"),
            avg(col("repeats").cast("double")).alias("repeat_share"),
            avg("kink").alias("mean_kink"),
            F.max("kink").alias("max_kink"),
            F.min(value).alias("lowest"),
        )
        .filter(col("points") >= _MIN_POINTS)
    )

    def series_median(name: str) -> Column:
        return median(name).over(Window.partitionBy(*SERIES_KEYS))

    def scale_by_noise(metric: Column) -> Column:
        return try_divide(F.abs(metric), series_median("mean_kink"))

    features = {
        "stuck": col("repeat_share"),
        "noise": scale_by_noise(col("mean_kink")),
        "spike": scale_by_noise(col("max_kink")),
        "own_offset": scale_by_noise(col("lowest") - series_median("lowest")),
        "peer_offset": scale_by_noise(
            col("mean_deviation") - series_median("mean_deviation")
        ),
        "peer_extreme": scale_by_noise(
            col("max_abs_deviation") - series_median("max_abs_deviation")
        ),
    }
    # Listing the peers would reorder the examples, changing the forest's sampling and scores.
    deviations = deviation_from_peers(readings, min_devices=2, max_listed=0)
    return (
        daily_stats.join(deviations, series_day_keys, "left")
        .withColumns(features)
        .groupBy(*_DEVICE_DAY_KEYS)
        .agg(*(F.max(name).alias(name) for name in features))
    )
