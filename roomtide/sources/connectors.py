"""Optional connectors. Requesting a missing one raises an error, with no silent fallback."""

import pyspark
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Maven coordinates to pass to `spark-submit --packages`.
PACKAGES = {
    "delta": "io.delta:delta-spark_2.13:4.0.0",
    "kafka": f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}",
}

# Session settings required by Delta Lake.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}

_PROVIDER_CLASSES = {
    "delta": "org.apache.spark.sql.delta.sources.DeltaDataSource",
    "kafka": "org.apache.spark.sql.kafka010.KafkaSourceProvider",
}


class MissingConnectorError(RuntimeError):
    """A required connector is not on the session's classpath."""


def require_connector(spark: SparkSession, source_format: str) -> None:
    """Raise `MissingConnectorError` if ``source_format`` needs a package that is not loaded."""
    if source_format not in _PROVIDER_CLASSES:
        return
    loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    try:
        loader.loadClass(_PROVIDER_CLASSES[source_format])
    except Py4JJavaError as error:
        raise MissingConnectorError(
            f"format {source_format!r} is not installed; start Spark with the release of "
            f"{PACKAGES[source_format]} that matches it"
        ) from error
