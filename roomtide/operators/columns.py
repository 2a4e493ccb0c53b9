"""Helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters reuse the result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate. A generator blocks this pushdown, and exploding a one-element array is the cheapest
    generator available.
    """
    return df.withColumn(name, explode(array(expression)))
