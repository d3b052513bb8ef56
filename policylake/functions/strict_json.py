"""Strict, standards-compliant JSON parsing and serialization.

Spark's ``from_json`` is fast but lenient: it ignores trailing content after the first value. To
detect this, a checksum of the input is appended as the last member, and the parser must reach it.
Input that cannot be verified this way falls back to ``json_tokens``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    substring,
    to_json,
    when,
    xxhash64,
)

from policylake.functions.binding import let
from policylake.functions.json_tokens import has_unpaired_surrogate

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}
# Matches an array, object, boolean or number that ``from_json`` has coerced to a string.
_NOT_A_STRING = r'\A(?:[\[{"]|(?:true|false|-?[.0-9]++(?:[eE][-+]?[0-9]++)?)\z)'


def append_checksum(text: Column) -> Column:
    """Append the text's hash as the last member; null unless it is valid Unicode ending in '}'."""
    trimmed = when(text.endswith("}"), text).otherwise(rtrim(text, lit(" \t\r\n")))
    # Slice as binary to avoid the cost of counting characters.
    prefix = substring(trimmed.cast("binary"), 1, octet_length(trimmed) - 1).cast(
        "string"
    )
    checksummed_json = concat(prefix, lit(',"_seal":'), xxhash64(text), lit("}"))
    return when(
        trimmed.endswith("}") & is_valid_utf8(text) & ~has_unpaired_surrogate(text),
        checksummed_json,
    )


def parse_with_checksum(checksummed_json: Column, schema: str) -> Column:
    """Parse checksummed JSON with ``schema``. The struct is valid only if ``is_fully_parsed``."""
    return from_json(
        checksummed_json,
        f"{schema}, _seal bigint, _unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def is_fully_parsed(parsed: Column, text: Column) -> Column:
    """Check whether the parser reached the text's checksum without any type mismatches."""
    checksum_matches = parsed.isNotNull() & (parsed["_seal"] == xxhash64(text))
    return checksum_matches & parsed["_unreadable"].isNull()


def is_unambiguous_string(member: Column) -> Column:
    """Check that a member parsed as a string cannot have been coerced from another JSON type."""
    starts_with_capital = (member >= "A") & (member < "[")
    return starts_with_capital | ~member.rlike(_NOT_A_STRING)


def to_compact_json(record: Column) -> Column:
    """Serialize a struct as compact JSON with explicit nulls and lowercase hex escapes."""
    # Only control characters are hex-escaped, so only the last digit can be a letter. Matching
    # backslash pairs avoids rewriting literal text that only looks like an escape sequence.
    escape_prefix = r"(?<!\\)((?:\\\\)*+\\u00[01])"

    def lowercase_escapes(text: Column) -> Column:
        normalized = text
        for letter in "ABCDEF":
            normalized = regexp_replace(
                normalized, escape_prefix + letter, f"$1{letter.lower()}"
            )
        return when(text.contains("\\u00"), normalized).otherwise(text)

    return let(to_json(record, {"ignoreNullFields": "false"}), lowercase_escapes)
