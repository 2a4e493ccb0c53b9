"""Forecast each floor's CO2 one hour ahead."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from roomtide.analytics.reports import hourly_floor_co2
from roomtide.functions.clock import HOUR, hour_of_day, is_weekend, seconds_between
from roomtide.schemas import FLOOR_KEYS
from roomtide.sources.scratch import store


def forecast_co2(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the floor-hours before ``cutoff`` and forecast the rest one hour ahead.

    A single global linear model predicts the next hourly change in CO2. Floor-specific behaviour
    is captured by the features: the mean change at this hour of day, and how the current level and
    last change differ from their means. With no training data, it predicts the previous value.
    """
    is_training = col("hour_start") < lit(cutoff)
    examples = store(_build_examples(hourly_floor_co2(readings), is_training))
    examples = examples.withColumn("features", array_to_vector(col("features")))
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        scored = test_df.withColumn("prediction", lit(0.0))
    else:
        regression = LinearRegression(labelCol="step", solver="normal", regParam=1e-3)
        scored = regression.fit(train_df).transform(test_df)
    predicted = greatest(col("previous") + col("prediction"), lit(0.0))
    return scored.select(
        *FLOOR_KEYS, "hour_start", "actual", "previous", predicted.alias("predicted")
    )


def _build_examples(hourly_co2: DataFrame, is_training: Column) -> DataFrame:
    """Build features known at forecast time for each floor-hour whose previous hour has data."""
    time_window = Window.partitionBy(*FLOOR_KEYS).orderBy("hour_start")
    is_consecutive = (
        seconds_between(lag("hour_start").over(time_window), "hour_start") == HOUR
    )
    deltas = (
        hourly_co2.withColumnRenamed("value", "actual")
        .withColumn("previous", when(is_consecutive, lag("actual").over(time_window)))
        .withColumn("step", col("actual") - col("previous"))
        .withColumn(
            "last_step", zeroifnull(when(is_consecutive, lag("step").over(time_window)))
        )
        .filter(col("previous").isNotNull())
    )

    def leave_one_out_mean(name: str, window: WindowSpec) -> Column:
        # Exclude the current row to avoid target leakage.
        train_value = when(is_training, col(name))
        other_count = count(train_value).over(window) - is_training.cast("int")
        return try_divide(
            F.sum(train_value).over(window) - zeroifnull(train_value), other_count
        )

    hour_of_day_keys = [*FLOOR_KEYS, hour_of_day("hour_start")]
    day_type_window = Window.partitionBy(*hour_of_day_keys, is_weekend("hour_start"))

    def seasonal_mean(name: str, fallback: Column) -> Column:
        all_days_mean = leave_one_out_mean(name, Window.partitionBy(*hour_of_day_keys))
        return coalesce(
            leave_one_out_mean(name, day_type_window), all_days_mean, fallback
        )

    features = array(
        seasonal_mean("step", lit(0.0)),
        col("previous") - seasonal_mean("previous", col("previous")),
        seasonal_mean("last_step", lit(0.0)),
        col("last_step"),
    )
    output_columns = [*FLOOR_KEYS, "hour_start", "actual", "previous", "step"]
    return deltas.select(*output_columns, features.alias("features"))
