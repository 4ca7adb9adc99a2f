"""Strict JSON line parsing with lenient type conversion of field values.

Every ``as_*`` function takes a ``JsonValue`` and returns null if it cannot be converted.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    map_entries,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rint,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)

from platepick.functions.arrays import bind
from platepick.functions.checkins import MAX_COUNT, SLOT_PATTERN

# Struct schemas passed to ``parse_object`` must include a string field with this name.
MARKER_FIELD = "_mark"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}

# Capture groups: sign, integer part, fractional part and exponent.
_NUMBER_PATTERN = r"\A\s*(?:\+|(-))?(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]{1,3}))?\s*\z"
_PLAIN_NUMBER_PATTERN = r"\A-?[1-9][0-9]*\.[0-9]*[1-9]\z"
_MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}"
# Patterns matching Spark's serialization of non-string JSON values.
_NESTED_PATTERN = r"\A[\[{]"
_NON_STRING_PATTERN = r'\A(?:[\[{]|(?:true|false|"-?Infinity"|-?\d[-.\dE]*+)\z)'

# Maps the first three letters of Spark's inferred SQL type to the JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}


@dataclass(frozen=True)
class JsonValue:
    """A JSON value: ``text`` is the string content or serialized value; ``variant`` distinguishes ``"7"`` from ``7``.

    Text is never read from the variant because Spark decodes it with the JVM's default charset, which
    corrupts it on machines without a UTF-8 locale.
    """

    text: Column
    variant: Column

    @classmethod
    def of(cls, line: Column, record: Column, field: str) -> "JsonValue":
        """Extract a field from a line parsed into a ``record`` of strings. Using the variant re-parses the line."""
        return cls(
            record[field],
            try_variant_get(try_parse_json(line), f"$.{field}", "variant"),
        )


def parse_object(line: Column, schema: str) -> Column:
    """Parse a line into a struct or map, returning null unless it is exactly one well-formed JSON object.

    Spark's parser stops after the first value and would accept ``{...}junk``. To detect this, the line is wrapped in an
    array and followed by its hash as a marker, which is the second element only if the line is a single value.
    """
    marker = F.hash(line).cast("string")
    wrapped = concat(
        lit('{"pair":['), line, lit(f',{{"{MARKER_FIELD}":'), marker, lit("}]}")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed.failure.isNull() & (
            get(parsed.pair, 1)[MARKER_FIELD].cast("string") == marker
        )
        return when(is_valid, get(parsed.pair, 0))

    return bind(
        from_json(
            wrapped, f"pair array<{schema}>, failure string", _STRICT_JSON_OPTIONS
        ),
        unwrap_if_valid,
    )


def json_kind(variant: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    pairs = ", ".join(
        f"'{sql_type}', '{json_type}'" for sql_type, json_type in _JSON_TYPES.items()
    )
    return expr(f"map({pairs})")[substring(schema_of_variant(variant), 1, 3)]


def _text_unless_non_string_match(value: JsonValue, pattern: str) -> Column:
    """Return the value's text, or null for a non-string value that matches ``pattern``."""
    return when(
        ~value.text.rlike(pattern) | (schema_of_variant(value.variant) == "STRING"),
        value.text,
    )


def _text_if_matches(value: JsonValue, pattern: str) -> Column:
    return when(value.text.rlike(pattern), value.text)


def as_string(value: JsonValue) -> Column:
    """Return the value if it is a JSON string."""
    return _text_unless_non_string_match(value, _NON_STRING_PATTERN)


def as_key(value: JsonValue) -> Column:
    """Return the value if it is a non-empty JSON string."""
    return when(value.text != "", as_string(value))


def as_text(value: JsonValue) -> Column:
    """Return strings unchanged, and numbers and booleans as text."""
    return _text_unless_non_string_match(value, _NESTED_PATTERN)


def as_decimal(value: JsonValue, precision: int = 3, scale: int = 1) -> Column:
    """Cast a number or numeric string to a decimal, rounding half up."""
    return _text_if_matches(value, _NUMBER_PATTERN).try_cast(
        f"decimal({precision},{scale})"
    )


def as_int(value: JsonValue) -> Column:
    """Cast a number or numeric string to an integer, truncating the fractional part."""
    return as_decimal(value, 38, 27).try_cast("int")


def as_plain_number(value: JsonValue) -> Column:
    """Format a number as the shortest decimal string with at least one decimal place: ``1.50e1`` becomes ``15.0``."""

    def normalize_number(text: Column) -> Column:
        sign, integer, fraction, exponent = (
            regexp_extract(text, _NUMBER_PATTERN, n) for n in range(1, 5)
        )
        shift = zeroifnull(exponent.try_cast("int"))
        padding = repeat(lit("0"), F.abs(shift) + 1)
        point_index = length(padding) + length(integer) + shift
        padded_decimal = overlay(
            concat(padding, integer, fraction, padding), lit("."), point_index + 1, 0
        )
        normalized = concat(
            sign, regexp_replace(padded_decimal, r"\A0+(?=[0-9])|(?<=[0-9])0+\z", "")
        )
        return when(text.rlike(_PLAIN_NUMBER_PATTERN), text).otherwise(normalized)

    return bind(_text_if_matches(value, _NUMBER_PATTERN), normalize_number)


def as_day(value: JsonValue) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date into a timestamp at midnight."""
    return (
        _text_if_matches(value, _MONTH_PATTERN + r"-[0-9]{2}\z")
        .try_cast("date")
        .cast("timestamp_ntz")
    )


def as_month(value: JsonValue) -> Column:
    """Parse ``yyyy-MM`` into a timestamp at midnight on the first day of the month."""
    return (
        _text_if_matches(value, _MONTH_PATTERN + r"\z")
        .try_cast("date")
        .cast("timestamp_ntz")
    )


def as_joined_strings(value: JsonValue) -> Column:
    """Join the string elements of a JSON array with commas."""
    texts = from_json(value.text, "array<string>")
    variants = value.variant.try_cast("array<variant>")
    return array_join(
        zip_with(
            texts, variants, lambda text, variant: as_string(JsonValue(text, variant))
        ),
        ",",
    )


def as_printed_checkins(value: JsonValue) -> Column:
    """Serialize the valid entries of a check-in object in the check-in table's string format."""

    def format_entry(entry: Column) -> Column:
        count = entry.value.try_cast("double")
        is_valid = (
            entry.key.rlike(rf"\A{SLOT_PATTERN}\z")
            & (json_kind(entry.value) == "number")
            & count.between(0, MAX_COUNT)
            & (count == rint(count))
        )
        return when(
            is_valid,
            concat(
                lit("'"), entry.key, lit("': "), count.try_cast("int").cast("string")
            ),
        )

    formatted_entries = transform(
        map_entries(value.variant.try_cast("map<string,variant>")), format_entry
    )
    return concat(lit("{"), array_join(formatted_entries, ", "), lit("}"))
