"""Strict text-to-value conversions used by the decoders.

Each returns null where the text does not convert, so callers can tell an
absent value (defaulted) from a bad one (rejected).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer, optionally signed.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# yyyy-MM-dd HH:mm:ss with an optional fraction, 'T' allowed for the space,
# and an optional trailing 'Z'.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z?\z"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


# Follows the text in the array that is parsed; it comes back last only if the text was one whole value.
_AFTER = "after the text 7c1f4be2"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str((1 << 31) - 1)}


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object and nothing else, whatever its size.

    Parsers stop at an object's end, so the text is read as the first of two
    elements of an array, in one pass. Objects that repeat a key count.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f', "{_AFTER}"]')), "array<string>", _STRICT)
    return F.coalesce(text.rlike(r"^[ \t\n\r]*+\{") & (F.array_position(elements, _AFTER) == 2), F.lit(False))


# A JSON string with its quotes; escaped characters stay in pairs.
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_MARK = "~"


def json_field_kinds(text: Column) -> Column:
    """The top-level fields of a JSON object as an array of ``field`` and ``kind``, each field once.

    Kinds are null, boolean, object, array, integer, number, string and empty; a
    string of digits is an integer. Parsing into text loses what was
    quoted, so every string is marked before.
    """
    marked = F.regexp_replace(text, _JSON_STRING, f'"{_MARK}$1"')
    values = F.from_json(marked, "map<string,string>", _STRICT)

    def kind(value: Column) -> Column:
        return (
            F.when(value.isNull(), "null")
            .when(value == _MARK, "empty")
            .when(value.rlike(f"^{_MARK}?-?[0-9]+\\z"), "integer")
            .when(value.startswith(_MARK), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def described(name: Column, value: Column) -> Column:
        return F.struct(F.substr(name, F.lit(len(_MARK) + 1)).alias("field"), kind(value).alias("kind"))

    names = F.array_distinct(F.map_keys(values))
    repeats = F.size(names) < F.size(F.map_keys(values))
    return F.when(repeats, F.transform(names, lambda n: described(n, F.element_at(values, n)))).otherwise(
        F.transform(F.map_entries(values), lambda e: described(e["key"], e["value"]))
    )


def parse_int64(text: Column) -> Column:
    """Base-10 text to bigint; null if not an integer or outside 64 bits."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def parse_event_time(text: Column) -> Column:
    """Event time text to a UTC timestamp truncated to milliseconds; null if malformed.

    The fraction keeps its first three digits (truncation, not rounding), and
    impossible calendar values such as February 30 give null.
    """
    # the pattern fixes where each part stands; a short fraction may be followed by the Z
    frac = F.rpad(F.replace(F.substring(text, 21, 3), F.lit("Z"), F.lit("")), 3, "0")
    canonical = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8), F.lit("."), frac, F.lit("Z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), canonical.try_cast("timestamp"))


def parse_iso_date(text: Column) -> Column:
    """yyyy-MM-dd text to a date; null unless it is a real calendar date."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
