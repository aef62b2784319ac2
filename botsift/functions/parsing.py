"""Strict parsers for numbers, UUIDs and JSON. Invalid input yields null."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    lower,
    ltrim,
    map_contains_key,
    md5,
    octet_length,
    overlay,
    regexp_replace,
    replace,
    rint,
    schema_of_variant,
    size,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# A version-4 UUID with all four hyphens or none.
UUID4 = r"(?i)^[0-9a-f]{8}(-?)[0-9a-f]{4}\1[4][0-9a-f]{3}\1[89ab][0-9a-f]{3}\1[0-9a-f]{12}\z"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def as_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces, if they fit ``data_type``."""
    text = text.cast("string")
    # Fast path: nearly every participant value is a single digit, which is much cheaper to check.
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    return when(is_digit | text.rlike(rf"^ *{INTEGER} *\z"), text.try_cast(data_type))


def as_number(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity, allowing surrounding spaces."""
    text = text.cast("string")
    pattern = rf"(?i)^ *(?:{DECIMAL}|nan|[+-]?inf(?:inity)?) *\z"
    return when(text.rlike(pattern), text.try_cast("double"))


def _format_uuid(hex_digits: Column) -> Column:
    return regexp_replace(
        hex_digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def as_uuid4(text: Column) -> Column:
    """Parse a version-4 UUID into canonical form: lowercase with hyphens."""
    return when(text.rlike(UUID4), _format_uuid(lower(replace(text, lit("-")))))


def derived_uuid4(*parts: Column) -> Column:
    """Derive a deterministic version-4 UUID from ``parts``, so a replayed row gets the same ID."""
    digest = md5(concat_ws("/", *parts))
    versioned = overlay(digest, lit("4"), 13)
    return _format_uuid(overlay(versioned, lit("8"), 17))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any leading byte order mark. Invalid UTF-8 yields null."""
    text = try_validate_utf8(content.cast("string"))
    return ltrim(text, lit("\ufeff"))


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains a non-whitespace character."""
    return line.rlike(r"\S")


def _parse_strict_json(
    text: Column, data_type: str, sentinel: Column, is_sentinel: Callable
) -> Column:
    """Parse exactly one complete JSON value.

    Spark's parsers stop after the first value and ignore trailing content. To detect this, the
    text is wrapped in an array, followed by a sentinel that the input cannot predict, and accepted
    only if the sentinel is parsed as the second and last element.
    """
    wrapped = concat(lit('{"items":['), text, lit(","), sentinel, lit("]}"))
    schema = f"items array<{data_type}>, damaged string"

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            parsed["damaged"].isNull() & (size(items) == 2) & is_sentinel(get(items, 1))
        )
        return when(is_valid, get(items, 0))

    return with_value(from_json(wrapped, schema, _STRICT_JSON), unwrap)


def json_object(text: Column, value_type: str = "string") -> Column:
    """Parse exactly one JSON object into a map from field names to ``value_type``."""
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit('{"'), text_hash, lit('":null}'))
    data_type = f"map<string,{value_type}>"
    return _parse_strict_json(
        text, data_type, sentinel, lambda item: map_contains_key(item, text_hash)
    )


def json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse exactly one JSON object into a struct with a variant for each named field."""
    text_hash = xxhash64(text).cast("string")
    sentinel = concat(lit('{"_marker":"'), text_hash, lit('"}'))
    data_type = f"struct<{', '.join(f'{name}: variant' for name in field_names)}, _marker: string>"
    return _parse_strict_json(
        text, data_type, sentinel, lambda item: item["_marker"] == text_hash
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant. Other JSON types yield null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a 32-bit integer from a variant holding a whole number or an integer string."""
    variant_type = schema_of_variant(value)
    number = value.try_cast("double")
    is_integral = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (
        number == rint(number)
    )
    return when(variant_type == "STRING", as_integer(value)).when(
        is_integral, number.try_cast("int")
    )


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that filter pushdown does not recompute it."""
    return explode(array(value))
