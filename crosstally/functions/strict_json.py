"""Strict JSON parsing that accepts exactly one valid object.

By default, Spark accepts single quotes and ``NaN`` and ignores anything after the first value,
so two records with a missing newline between them would silently be parsed as one.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    format_string,
    from_json,
    get_json_object,
    instr,
    length,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Field in which the parser stores malformed input.
CORRUPT_RECORD_COLUMN = "_unreadable"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

# The parser rejects numbers with more digits than this.
_MAX_NUMBER_LENGTH = 1000

# Captures the text before the next oversized number, then the number if it is a valid JSON value.
_NEXT_LONG_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|[\d.eE+-]{{1,{_MAX_NUMBER_LENGTH}}}+(?![\d.eE+-]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)


def parse_object(text: Column, schema: str) -> Column:
    """Parse the top-level keys declared in ``schema`` (DDL) into a struct.

    The struct is only reliable where :func:`is_object` is true. A ``string`` field accepts any
    value as JSON text; a ``variant`` field also distinguishes a missing key from a JSON null.
    Spark normalizes numbers while parsing (1.10 becomes 1.1); :func:`mark_numbers` prevents that.
    """
    return from_json(text, f"{schema}, {CORRUPT_RECORD_COLUMN} string", _STRICT_OPTIONS)


def declared_fields(parsed: Column) -> Column:
    """Drop the corrupt record field from the result of :func:`parse_object`."""
    return parsed.dropFields(CORRUPT_RECORD_COLUMN)


def is_object(text: Column, parsed: Column) -> Column:
    """Return whether ``text``, parsed as ``parsed``, is a single valid JSON object. Never null."""
    return (
        parsed.isNotNull()
        & parsed[CORRUPT_RECORD_COLUMN].isNull()
        & has_no_trailing_content(text)
    )


def has_no_trailing_content(text: Column) -> Column:
    """Return whether only whitespace follows the valid JSON object at the start of ``text``.

    The fast path checks whether the first closing brace is the last character. Otherwise, the
    text is wrapped in an array with its hash appended as a sentinel, which is the second element
    only if there is no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    second_element = get_json_object(
        concat(lit("["), text, lit(","), sentinel, lit("]")), "$[1]"
    )
    # Avoid OR here: Spark eagerly evaluates both operands if a projection uses it twice.
    return when(instr(text, "}") == length(text), True).otherwise(
        second_element.eqNullSafe(sentinel)
    )


def number_marker(text: Column) -> Column:
    """Build a short marker from the hash of ``text``, so it is unlikely to occur in ``text``."""
    return format_string("<%x>", xxhash64(text))


def mark_numbers(text: Column) -> Column:
    """Convert each number in valid JSON to a string delimited by :func:`number_marker`."""
    replacement = format_string('$1"%1$s$2%1$s"', number_marker(text))
    return regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement)


def unmark_numbers(value: Column, text: Column) -> Column:
    """Restore the original number literals in a value parsed from ``mark_numbers(text)``."""
    pattern = format_string('"?%1$s([^<]*)%1$s"?', number_marker(text))
    return regexp_replace(value, pattern, lit("$1"))


def quote_long_numbers(text: Column) -> Column:
    """Quote numbers that exceed the parser's length limit. Malformed JSON stays malformed."""
    return _replace_long_numbers(text, '"$2"')


def zero_long_numbers(text: Column) -> Column:
    """Like :func:`quote_long_numbers`, but substitute 0 to keep the type instead of the digits."""
    return _replace_long_numbers(text, " 0")


def parse_variant_fields(text: Column) -> Column:
    """Parse a JSON object into a map of variants, keeping the last value of duplicate keys."""
    return try_variant_get(try_parse_json(text), "$", "map<string, variant>")


def split_object_array(text: Column) -> Column:
    """Split a single valid, non-empty array of objects into JSON strings; otherwise return null."""
    sanitized = zero_long_numbers(text)
    elements = try_variant_get(try_parse_json(sanitized), "$", "array<variant>")
    all_objects = forall(
        elements, lambda value: schema_of_variant(value).like("OBJECT%")
    )
    is_single_array = text.rlike(r"\]\s*$") & has_no_trailing_content(sanitized)
    marked_elements = from_json(mark_numbers(text), "array<string>")
    restored_elements = transform(
        marked_elements, lambda value: unmark_numbers(value, text)
    )
    return when((size(elements) > 0) & all_objects & is_single_array, restored_elements)


def string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_or_null(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_type(variant_schema: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _replace_long_numbers(text: Column, replacement: str) -> Column:
    replaced = regexp_replace(text, _NEXT_LONG_NUMBER_PATTERN, f"$1{replacement}")
    return when(octet_length(text) > _MAX_NUMBER_LENGTH, replaced).otherwise(text)
