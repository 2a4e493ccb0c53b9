"""Multivariate anomaly detection on each floor's temperature, humidity and CO2."""

from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_samp, lit

from roomtide.analytics.reports import CLIMATE_TYPES, floor_climate, filter_known_floors
from roomtide.schemas import FLOOR_KEYS

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27

# Added to each variance so the covariance matrix is invertible even when values are constant.
VARIANCE_FLOOR = 0.01


def score_climate(
    readings: DataFrame, cutoff: datetime, min_hours: int = 24
) -> DataFrame:
    """Score each floor-hour at or after ``cutoff`` against that floor's history before ``cutoff``.

    ``score`` is the squared Mahalanobis distance, computed by Gaussian elimination: each sensor
    type adds its squared standardised residual and is then regressed out of the remaining types.
    """
    hourly_climate = floor_climate(filter_known_floors(readings)).dropna(
        subset=CLIMATE_TYPES
    )
    is_training = col("hour_start") < lit(cutoff)
    covariances = [
        (covar_samp(a, b) + (VARIANCE_FLOOR if a == b else 0.0)).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(CLIMATE_TYPES, 2)
    ]
    models = (
        hourly_climate.filter(is_training)
        .groupBy(*FLOOR_KEYS)
        .agg(
            count("*").alias("training_hours"),
            *(avg(name).alias(f"mean_{name}") for name in CLIMATE_TYPES),
            *covariances,
        )
        .filter(col("training_hours") >= min_hours)
    )

    deviations = {name: col(name) - col(f"mean_{name}") for name in CLIMATE_TYPES}
    scored = hourly_climate.filter(~is_training).join(models, list(FLOOR_KEYS))
    scored = scored.withColumns({**deviations, "score": lit(0.0)})
    for index, pivot in enumerate(CLIMATE_TYPES):
        remaining_types = CLIMATE_TYPES[index + 1 :]
        deviation, variance = col(pivot), col(f"{pivot}_{pivot}")
        slopes = {name: col(f"{pivot}_{name}") / variance for name in remaining_types}
        updates = {"score": col("score") + deviation * deviation / variance}
        updates |= {
            name: col(name) - slopes[name] * deviation for name in remaining_types
        }
        for a, b in combinations_with_replacement(remaining_types, 2):
            updates[f"{a}_{b}"] = col(f"{a}_{b}") - slopes[a] * col(f"{pivot}_{b}")
        scored = scored.withColumns(updates)
    is_anomaly = (col("score") > ANOMALY_THRESHOLD).alias("unusual")
    return scored.select(
        *FLOOR_KEYS, "hour_start", "training_hours", "score", is_anomaly
    )
