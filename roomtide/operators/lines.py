"""Parsing for landed files stored as a table with one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from roomtide.functions.payload import parse_records


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into one row per wire record, preserving the other columns."""
    return lines.select("*", inline(parse_records("line"))).drop("line")
