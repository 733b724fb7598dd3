"""Strict JSON parsing and serialization."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from fieldtrail.functions.syntax import let, quote

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_STRING_CONTENT_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"
_BRACKET_IN_STRING_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'
# Matches an opening quote and a $$ or ## prefix, but only in keys (strings followed by a colon).
_KEY_PREFIX_PATTERN = rf'"(?:\$\$|##)(?<!\\...)(?={_STRING_CONTENT_PATTERN}"\s*+:)'


def from_json(text: str, schema: str, **extra_options: str) -> str:
    """Call Spark's ``from_json`` with single quotes and non-numeric numbers disallowed."""
    options = {**STRICT_JSON_OPTIONS, **extra_options}
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, {quote(schema)}, map({options_sql}))"


def parse_json(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``; null unless it is exactly one JSON value of that type.

    On its own, ``from_json`` ignores trailing content and returns partial results. Wrapping the
    input as the first of exactly two members of an object detects both cases. The member keys
    include a hash of the input, so it cannot close the wrapper and inject a matching one.
    """
    if not text.isidentifier():
        return let("json_text", text, parse_json("json_text", data_type))
    first_key, last_key = (f"concat('{marker}', xxhash64({text}))" for marker in "<>")
    wrapped = f"""concat('{{"members":{{"', {first_key}, '":', {text}, ',"', {last_key}, '":null}}}}')"""
    schema = f"members MAP<STRING, {data_type}>, misfit STRING"
    return let(
        "frame",
        from_json(wrapped, schema, columnNameOfCorruptRecord="misfit"),
        f"""IF(frame.misfit IS NULL AND map_keys(frame.members) = array({first_key}, {last_key}),
               map_values(frame.members)[0], NULL)""",
    )


def has_nested_json_in_string_field(text: str, parsed: str, schema: StructType) -> str:
    """Check whether ``text`` has an object or array where ``schema`` expects a string.

    In ``parsed``, the result of parsing ``text``, Spark keeps such a value as raw JSON, which looks
    the same as a string starting with a bracket. To distinguish them, the few rows that have either
    are reparsed with the leading bracket of real strings masked.
    """
    masked = f"""regexp_replace({text}, {quote(_BRACKET_IN_STRING_PATTERN)}, '"_')"""
    recheck = let(
        "again",
        from_json(masked, schema.toDDL()),
        _any_string_starts_with_bracket("again", schema),
    )
    return f"IF({_any_string_starts_with_bracket(parsed, schema)}, {recheck}, false)"


def is_json_object(text: str) -> str:
    """Check whether ``text`` is a single well-formed JSON object, regardless of its keys."""
    return f"({parse_json(text, 'STRUCT<any_key: STRING>')} IS NOT NULL)"


def json_or_null(text: str) -> str:
    """Return ``text`` if it is well-formed JSON, otherwise the JSON literal ``null``."""
    return f"IF({parse_json(text, 'STRING')} IS NULL, 'null', {text})"


def decode_json_string(text: str, otherwise: str = "NULL") -> str:
    """Decode a JSON string literal; null if it is malformed, ``otherwise`` for any other input."""
    starts_with_quote = rf"""startswith(trim(LEADING ' \t\r\n' FROM {text}), '"')"""
    return f"IF({starts_with_quote}, {parse_json(text, 'STRING')}, {otherwise})"


def encode_json_string(text: str) -> str:
    """Encode ``text`` as a JSON string literal, with line breaks escaped."""
    return f"trim(BOTH '[]' FROM to_json(array({text})))"


def decode_payload(payload: str) -> str:
    """Return a payload's document text, removing the outer JSON string encoding if present."""
    return decode_json_string(payload, otherwise=payload)


def strip_key_prefixes(text: str) -> str:
    """Strip the ``$$`` or ``##`` prefix from JSON keys, leaving values unchanged."""
    return f"""regexp_replace({text}, {quote(_KEY_PREFIX_PATTERN)}, '"')"""


def tag_scalars(text: str) -> str:
    """Prefix every JSON string (key or value) with ``'`` and wrap every number in quotes.

    When the result is parsed as plain strings, the first character of each value identifies its
    JSON type, and numbers keep their original formatting.
    """
    tagged = f"""regexp_replace({text}, {quote(f'"({_STRING_CONTENT_PATTERN}")')}, '"\\'$1')"""
    return f"""regexp_replace({tagged}, {quote(f'"({_STRING_CONTENT_PATTERN})"|({_NUMBER_PATTERN})')}, '"$1$2"')"""


def untag_scalars(text: str) -> str:
    """Remove the type tags added by `tag_scalars`."""
    scalar_pattern = f"""(")'({_STRING_CONTENT_PATTERN}")|"({_NUMBER_PATTERN})\""""
    return f"regexp_replace({text}, {quote(scalar_pattern)}, '$1$2$3')"


def _any_string_starts_with_bracket(value: str, data_type: DataType) -> str:
    """Recursively check whether any string in ``value`` starts with ``{`` or ``[``."""
    if isinstance(data_type, StringType):
        return f"startswith({value}, '{{') OR startswith({value}, '[')"
    if isinstance(data_type, ArrayType):
        return f"exists({value}, entry -> {_any_string_starts_with_bracket('entry', data_type.elementType)})"
    if isinstance(data_type, StructType):
        return " OR ".join(
            _any_string_starts_with_bracket(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    return "false"
