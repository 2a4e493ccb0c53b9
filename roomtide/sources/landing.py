"""Readers for the landing folder, where collectors upload JSON Lines files.

A JSON object produces one wire record, and an array of objects produces one per element. A
malformed line produces an all-null record that validation drops, so bad input cannot fail a job.
Files must be moved into the folder atomically. Subfolders are read recursively.

Every batch lists the entire folder. To keep it small, set ``cleanSource=archive`` and
``sourceArchiveDir`` so that Spark archives each file once it has been ingested.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, btrim, coalesce, inline, lit, when

from roomtide.functions.payload import parse_records
from roomtide.schemas import WIRE
from roomtide.sources.storage import Location

# By default, Spark silently ignores new files modified more than a week before the latest file
# it has seen, which could drop a collector's delayed upload.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


def read_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read wire records from the files currently in ``folder``."""
    return _parse_records(spark.read.options(**_RECURSIVE_LOOKUP_OPTIONS).text(folder))


def stream_landing_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream wire records from existing and new files, reading each file once per checkpoint.

    ``options`` are passed to Spark's file source, for example ``maxFilesPerTrigger``.
    """
    Location(spark, folder).make_folder()
    return _parse_records(
        spark.readStream.options(
            **(_RECURSIVE_LOOKUP_OPTIONS | UNLIMITED_FILE_AGE_OPTIONS | options)
        ).text(folder)
    )


def _parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines with the message parser, so file and message ingestion stay consistent."""
    is_blank = btrim("value", lit(" \t")) == ""
    malformed_fallback = when(~is_blank, array(lit(None).cast(WIRE)))
    return lines_df.select(inline(coalesce(parse_records("value"), malformed_fallback)))
