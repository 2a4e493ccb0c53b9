"""JSON expressions for message payloads and file lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    rlike,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from roomtide.schemas import WIRE

_JSON_OBJECT_SCHEMA = "map<string,string>"

# Possessive quantifiers keep the match iterative, so a long string cannot overflow the stack.
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+")'

STRING_MARKER = "s"

_TEXT_FIELDS = [field.name for field in WIRE if field.dataType == StringType()]
_NUMBER_REGEX = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NONSTANDARD_INFINITY_REGEX = r'("?)(?:[+-]INF|\+Infinity)\2'

# Matches a field whose value may not conform to its schema type.
_NEEDS_NORMALISATION_REGEX = (
    rf'"(?:(?:{"|".join(_TEXT_FIELDS)})"\s*+:\s*+[-\d]'
    r'|value"\s*+:\s*+(?!-?\d|null)|floor"\s*+:\s*+(?!\d{1,9}+[,}]|null))'
)


def parse_record(text: Column | str) -> Column:
    """Parse a JSON object with the wire schema. Missing and mistyped fields are null."""
    return from_json(_normalise_wire_json(text), WIRE)


def parse_records(line: Column | str) -> Column:
    """Parse a JSON object or array of objects into an array of records; otherwise return null."""
    return from_json(_normalise_wire_json(line), ArrayType(WIRE))


def quote_numbers(text: Column | str, *field_names: str) -> Column:
    """Quote numbers in the given fields, so ``1.50`` read as a string does not become ``1.5``."""
    return regexp_replace(
        text, f"{_field_regex(*field_names)}({_NUMBER_REGEX})", '$1"$2"'
    )


def _field_regex(*field_names: str) -> str:
    """Build a regex matching any of the given JSON keys, written without escapes, and its colon."""
    return rf'((?<!\\)"(?:{"|".join(field_names)})"\s*+:\s*+)'


def _normalise_wire_json(text: Column | str) -> Column:
    """Normalise the few records that Spark would not parse according to the wire format.

    Spark accepts extra spellings of infinity. It also skips mistyped numeric values, which would
    retain the earlier value of a duplicate key. Inserting a null between them resets the field.
    """
    normalised = regexp_replace(
        text, _field_regex("value") + _NONSTANDARD_INFINITY_REGEX, "$1null"
    )
    normalised = regexp_replace(normalised, _field_regex("value", "floor"), "$1null,$1")
    needs_normalisation = rlike(text, lit(_NEEDS_NORMALISATION_REGEX))
    return coalesce(
        when(needs_normalisation, quote_numbers(normalised, *_TEXT_FIELDS)), text
    )


def format_record() -> Column:
    """Serialise the row's wire fields as a JSON object in schema order, including nulls."""
    return to_json(struct(*WIRE.names), {"ignoreNullFields": "false"})


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is a single well-formed JSON object, regardless of its fields."""
    return from_json(text, _JSON_OBJECT_SCHEMA).isNotNull()


def mark_strings(text: Column | str) -> Column:
    """Prefix every JSON string, including field names, with `STRING_MARKER`.

    Spark parses ``7`` and ``"7"`` to the same string. After marking they parse as ``7`` and
    ``s7``, so a single parse yields both the value and its original JSON type.
    """
    return regexp_replace(text, _STRING_TOKEN, f'"{STRING_MARKER}$1')


def unmark(marked: Column | str) -> Column:
    """Strip the `STRING_MARKER` prefix from a marked string."""
    return substr(marked, lit(len(STRING_MARKER) + 1))


def marked_fields(text: Column | str) -> Column:
    """Return an object's top-level fields as marked ``(key, value)`` pairs, keeping duplicates."""
    return map_entries(
        from_json(mark_strings(text), _JSON_OBJECT_SCHEMA, {"allowSingleQuotes": False})
    )


def marked_kind(marked: Column) -> Column:
    """Return the JSON type of a value parsed as a string from marked JSON."""
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(STRING_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def marked_int(marked: Column) -> Column:
    """Cast a marked JSON value to int, or return null if it is not an unquoted 32-bit integer."""
    return when(marked.rlike(r"\A-?\d+\z"), marked.try_cast("int"))
