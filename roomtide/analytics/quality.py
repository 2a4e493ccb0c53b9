"""Data quality audits, profiling and repairs for incoming records."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_xor,
    btrim,
    coalesce,
    col,
    count_if,
    floor,
    grouping,
    inline,
    isnan,
    length,
    lit,
    nanvl,
    posexplode,
    posexplode_outer,
    reverse,
    sha2,
    struct,
    translate,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

from roomtide.functions.clock import parse_lenient_time
from roomtide.functions.payload import marked_fields, marked_kind, parse_records, unmark
from roomtide.functions.rules import DEFAULT_RULES, UNITS, Rules, has_required_fields
from roomtide.functions.summaries import count_readings
from roomtide.operators.columns import with_column_once
from roomtide.operators.sliced import with_row_index
from roomtide.operators.validation import (
    filter_complete,
    filter_in_range,
    parse_time,
    with_event_time,
)
from roomtide.schemas import READING, SERIES_KEYS, WIRE
from roomtide.sources.scratch import store

_LINES_PER_SLICE = 2**16


def audit_files(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count blank and malformed lines, and accepted and rejected records, per landed file."""
    is_blank = btrim("line", lit(" \t")) == ""
    records = (
        with_column_once(lines, "records", parse_records("line"))
        .select(
            "file_name",
            is_blank.alias("blank"),
            (col("records").isNull() & ~is_blank).alias("malformed"),
            posexplode_outer("records").alias("record_no", "record"),
        )
        .select("*", "record.*")
    )
    is_record = col("record_no").isNotNull()
    is_accepted = rules.first_violation().isNull()
    accepted_time = when(is_accepted, col("event_time"))
    return (
        with_event_time(records, rules)
        .groupBy("file_name")
        .agg(
            count_if(~is_record | (col("record_no") == 0)).alias("line_count"),
            count_if("blank").alias("blank_lines"),
            count_if("malformed").alias("malformed_lines"),
            count_if(is_accepted).alias("accepted"),
            count_if(is_record & ~is_accepted).alias("rejected"),
            F.min(accepted_time).alias("first_event"),
            F.max(accepted_time).alias("last_event"),
        )
    )


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Return files with the same lines, in the same order, as a file that landed earlier.

    Files are never reassembled. Each line is hashed with its rank in the file, and the hashes are
    XORed into a 192-bit fingerprint, so only digests are shuffled.
    """
    digests = lines.withColumn("digest", unhex(sha2("line", 256))).drop("line")
    slice_index = floor(col("line_no") / _LINES_PER_SLICE)
    ranked = with_row_index(
        digests, ["file_name"], ["line_no"], slice_index, name="rank"
    )
    hashes = [bit_xor(xxhash64(lit(seed), "rank", "digest")) for seed in range(3)]
    files = store(
        ranked.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("line_count"),
            array(*hashes).alias("fingerprint"),
        )
    )
    content_keys = ["fingerprint", "line_count"]
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    originals = store(
        files.groupBy(*content_keys).agg(earliest_file.alias("original_file"))
    )
    return (
        files.join(originals, content_keys)
        .filter(col("file_name") != col("original_file"))
        .select("file_name", "landed_at", "original_file", "line_count")
    )


def count_rejects_per_device(
    records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count accepted records and violations of each rule per device. Violations can overlap."""
    missing_field = ~has_required_fields()
    bad_timestamp = col("event_time").isNull()
    out_of_range = col("value").isNotNull() & ~rules.in_range()
    total = F.count("*")
    rejected = count_if(missing_field | bad_timestamp | out_of_range)
    return (
        with_event_time(records, rules)
        .groupBy("device_id")
        .agg(
            total.alias("records"),
            (total - rejected).alias("accepted"),
            count_if(missing_field).alias("missing_field"),
            count_if(bad_timestamp).alias("bad_timestamp"),
            count_if(out_of_range).alias("out_of_range"),
            (rejected / total).alias("reject_share"),
        )
    )


def recover_timestamps(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recover readings rejected only for their timestamp format.

    Accepts timestamps with fractional seconds, a ``+hh:mm`` or ``-hh:mm`` offset, or no time zone.
    """
    recovered_time = when(
        rules.event_time().isNull(), parse_lenient_time(col("timestamp"))
    )
    readings = with_column_once(records, "event_time", recovered_time)
    return filter_in_range(filter_complete(readings), rules).select(
        *READING.names, "timestamp"
    )


def apply_range_rules(records: DataFrame, range_rules: DataFrame) -> DataFrame:
    """Return complete readings with a ``verdict`` based on the bounds in ``range_rules``."""
    value = col("value")
    low, high = (nanvl(col(name), lit(None)) for name in ("min_value", "max_value"))
    verdict = (
        when(col("has_rule") & isnan(value), "not_a_number")
        .when(value < low, "too_low")
        .when(value > high, "too_high")
        .otherwise("accepted")
    )
    return (
        filter_complete(parse_time(records))
        .join(range_rules.withColumn("has_rule", lit(True)), "type", "left")
        .select(*READING.names, verdict.alias("verdict"))
    )


def count_rule_verdicts(verdicts: DataFrame, range_rules: DataFrame) -> DataFrame:
    """Count the verdicts from `apply_range_rules` for each type that has readings or a rule."""
    outcomes = ("accepted", "too_low", "too_high", "not_a_number")
    counts = verdicts.groupBy("type").agg(
        F.count("*").alias("checked"),
        *(count_if(col("verdict") == name).alias(name) for name in outcomes),
    )
    types_with_rules = range_rules.select("type", lit(True).alias("rule"))
    return counts.join(types_with_rules, "type", "full").select(
        "type",
        col("rule").isNotNull().alias("has_rule"),
        *(coalesce(name, lit(0)).alias(name) for name in ("checked", *outcomes)),
    )


def profile_payload_fields(envelopes: DataFrame) -> DataFrame:
    """Profile the top-level payload fields and their JSON types per topic."""
    parsed = with_column_once(
        envelopes, "fields", marked_fields(col("value").cast("string"))
    )
    reversed_fields = parsed.select(
        "topic", "timestamp", reverse("fields").alias("fields")
    )
    is_last_occurrence = array_position("names", col("entry.key")) == col("place") + 1
    return (
        reversed_fields.withColumn("names", col("fields.key"))
        .select(
            "topic", "timestamp", "names", posexplode("fields").alias("place", "entry")
        )
        .filter(is_last_occurrence)
        .groupBy(
            "topic",
            unmark("entry.key").alias("field"),
            marked_kind(col("entry.value")).alias("kind"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .withColumn("in_schema", col("field").isin(WIRE.names))
        .select(
            "topic", "field", "kind", "in_schema", "messages", "first_seen", "last_seen"
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: null count, exact cardinality, skew and string lengths.

    Uses grouping sets to count the values of all columns in a single scan.
    """
    columns = df.columns
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    frequencies = df.groupingSets([[name] for name in columns], *columns).agg(
        column_name.alias("_column"), F.count("*").alias("_rows")
    )
    row_count = col("_rows")

    def build_profile(name: str) -> Column:
        is_current_column = col("_column") == name
        value = col(name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        counts = {
            "row_count": F.sum(when(is_current_column, row_count)),
            "null_count": F.sum(when(is_current_column & value.isNull(), row_count)),
            "distinct_count": F.count(value),
            "top_count": F.max(when(value.isNotNull(), row_count)),
        }
        empty_count = (
            zeroifnull(F.sum(when(value == "", row_count))) if is_string else lit(None)
        )
        max_length = F.max(length(value)) if is_string else lit(None)
        return struct(
            lit(name).alias("column_name"),
            *(zeroifnull(count).alias(label) for label, count in counts.items()),
            empty_count.cast("long").alias("empty_count"),
            max_length.cast("int").alias("max_length"),
        )

    profiles = frequencies.agg(array(*map(build_profile, columns)).alias("profiles"))
    return profiles.select(inline("profiles"))


def repair_records(records: DataFrame) -> DataFrame:
    """Trim and lowercase ``type``, convert temperatures to Celsius, and flag rows as ``repaired``.

    Only ASCII letters are lowercased, so the result does not depend on Unicode case rules.
    """
    normalised_type = translate(
        trim("type"), string.ascii_uppercase, string.ascii_lowercase
    )
    normalised = with_column_once(records, "_type", normalised_type)
    value, unit = col("value"), col("unit")
    needs_conversion = coalesce(
        (col("_type") == "temperature") & unit.isin("°F", "K"), lit(False)
    )
    celsius = when(unit == "K", value - 273.15).otherwise((value - 32) / 1.8)
    repairs = {
        "type": col("_type"),
        "value": when(needs_conversion, F.round(celsius, 2)).otherwise(value),
        "unit": when(needs_conversion, UNITS["temperature"]).otherwise(unit),
        "repaired": needs_conversion | ~col("_type").eqNullSafe(col("type")),
    }
    return normalised.withColumns(repairs).drop("_type")


def find_conflicts(readings: DataFrame) -> DataFrame:
    """Return the timestamps at which a device reported conflicting values for the same type."""
    measurement_keys = [*SERIES_KEYS, "event_time"]
    return (
        readings.groupBy(*measurement_keys, "value")
        .agg(count_readings())
        .groupBy(*measurement_keys)
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("distinct_values") > 1)
    )
