"""Exact parsing of arbitrary JSON objects using column expressions.

Spark's parsers reject long numbers, long keys and deep nesting, round numbers with an exponent, and
replace unpaired surrogates with '?'. This module keeps each value as raw text, a *token*, until a
field is decoded from it. A nested array or object is represented by its opening bracket only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    get_json_object,
    is_valid_utf8,
    least,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    rtrim,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from policylake.functions.binding import let

# Wide enough to run validation rules on integers that are far too large to store.
INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_MAX_DIGITS, _STORABLE_DIGITS = 38, 19

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = (
    rf"{_STRING}|-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+|true|false|null"
)
_TOKEN = rf"{_SCALAR}|[\[\]{{}}:,]|[^ \t\r\n](?s:.*+)"
_MEMBER = (
    rf"{_WHITESPACE}({_STRING}){_WHITESPACE}:{_WHITESPACE}({_SCALAR}){_WHITESPACE}"
)
_FLAT_MEMBER = rf"\G(?:\A{_WHITESPACE}\{{|(?!\A),){_MEMBER}"
_NO_UNPAIRED_SURROGATES = (
    r"\A(?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]|\\(?!u[dD][89a-fA-F]).)*+\z"
)

# LL(1) parse table: maps (top of stack, next token) to the symbols that replace the top. Symbols:
# O = object, M/m = first/subsequent members, K = key, V = value, A/a = first/subsequent array
# elements. String tokens are represented by a quotation mark and all other scalars by 0.
_VALUE_PRODUCTIONS = {'"': "", "0": "", "{": "M", "[": "A"}
_GRAMMAR = {
    "O{": "M",
    'M"': ":Vm",
    "M}": "",
    "m,": "K:Vm",
    "m}": "",
    'K"': "",
    "::": "",
    "A]": "",
    "a,": "Va",
    "a]": "",
    **{f"V{token}": production for token, production in _VALUE_PRODUCTIONS.items()},
    **{
        f"A{token}": f"{production}a"
        for token, production in _VALUE_PRODUCTIONS.items()
    },
}
_TYPES_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    entries = ", ".join(f"'{name}', '{value}'" for name, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), key)


def _first_char(text: Column) -> Column:
    return substring(text, 1, 1)


def has_unpaired_surrogate(text: Column) -> Column:
    """Check whether JSON text contains an unpaired surrogate escape, which is invalid Unicode."""
    return text.contains("\\u") & ~text.rlike(_NO_UNPAIRED_SURROGATES)


def parse_object(text: Column) -> Column:
    """Parse a single UTF-8 JSON object into reversed ``keys`` and ``tokens``; null if invalid."""

    def build_members(keys: Column, tokens: Column) -> Column:
        names = transform(reverse(keys), _unquote)
        return struct(names.alias("keys"), reverse(tokens).alias("tokens"))

    def parse_nested(tokens: Column) -> Column:
        def extract_members(colon_positions: Column) -> Column:
            keys = transform(colon_positions, lambda position: tokens[position - 1])
            values = transform(colon_positions, lambda position: tokens[position + 1])
            return when(colon_positions.isNotNull(), build_members(keys, values))

        return let(_find_top_level_colons(tokens), extract_members)

    unmatched = regexp_replace(text, _FLAT_MEMBER, "")
    is_flat = text.contains("{") & unmatched.rlike(rf"\A\}}{_WHITESPACE}\z")
    flat_members = build_members(
        *(regexp_extract_all(text, lit(_FLAT_MEMBER), group) for group in (1, 2))
    )
    return (
        when(~is_valid_utf8(text) | ~text.contains("}"), None)
        .when(is_flat, flat_members)
        .otherwise(let(regexp_extract_all(text, lit(_TOKEN), 0), parse_nested))
    )


def _find_top_level_colons(tokens: Column) -> Column:
    """Return the token positions of top-level colons, or null if the tokens violate the grammar."""

    def classify_token(token: Column, position: Column) -> Column:
        scalar_symbol = when(token.startswith('"'), '"').otherwise("0")
        kind = when(token.isin(*"[]{}:,"), token).when(
            token.rlike(rf"\A(?:{_SCALAR})\z"), scalar_symbol
        )
        return struct(kind.alias("kind"), position.alias("place"))

    def build_state(stack: Column, colons: Column) -> Column:
        return struct(stack.alias("stack"), colons.alias("colons"))

    def consume_token(state: Column, token: Column) -> Column:
        stack, colons = state["stack"], state["colons"]
        production = _map_lookup(
            _GRAMMAR, concat(_first_char(stack).cast("string"), token["kind"])
        )
        return build_state(
            concat(production.cast("binary"), substr(stack, lit(2))),
            when(stack == b":Vm", array_append(colons, token["place"])).otherwise(
                colons
            ),
        )

    initial_state = build_state(lit(b"O"), expr("CAST(array() AS ARRAY<INT>)"))
    return aggregate(
        transform(tokens, classify_token),
        initial_state,
        consume_token,
        lambda final_state: when(final_state["stack"] == b"", final_state["colons"]),
    )


def member(parsed: Column, key: Column | str) -> Column:
    """Return the token for the last occurrence of ``key`` in a parsed object, or null if absent."""
    return get(
        parsed["tokens"], (array_position(parsed["keys"], lit(key)) - 1).cast("int")
    )


def json_type(token: Column) -> Column:
    """Return the token's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return coalesce(
        _map_lookup(_TYPES_BY_FIRST_CHAR, _first_char(token)), lit("number")
    )


def _unquote(token: Column) -> Column:
    unquoted = substring(token, 2, length(token) - 2)
    return when(token.contains("\\"), get_json_object(token, "$")).otherwise(unquoted)


def string_value(token: Column) -> Column:
    """Decode a JSON string token; null for other types or strings with unpaired surrogates."""
    return when(token.startswith('"') & ~has_unpaired_surrogate(token), _unquote(token))


def integer_value(token: Column) -> Column:
    """Convert an integral number, digit string or boolean token to integer text; otherwise null.

    Short integer literals stay as plain digits. Others are encoded like ``-123e40``: the sign, the
    leading digits and the total digit count (not an exponent), as decoded by ``whole_numbers``.
    """

    def encode_integer(number: Column) -> Column:
        pattern = r"\A\+?(-?)(\d++)\.?(\d*+)[eE]?(.*)"
        parts = (regexp_extract(number, pattern, group) for group in range(1, 5))
        sign, integer_part, fraction, exponent = parts
        digits = ltrim(concat(integer_part, fraction), lit("0"))
        shift = coalesce(exponent.try_cast("double"), lit(0)) - length(fraction)
        digit_count = least(length(digits) + shift, lit(2.0**53))
        prefix = concat(sign, substring(digits, 1, _MAX_DIGITS))
        encoded = concat_ws("e", prefix, digit_count.try_cast("long"))
        is_integer = length(rtrim(digits, lit("0"))) <= digit_count
        return when(digits == "", "0").when(is_integer, encoded)

    return (
        when(token.rlike(r"\A-?\d{1,18}\z"), token)
        .when(
            token.rlike(r'\A(?:[-\d]|"[-+]?(?:\d|\\u003\d)++")'),
            let(_normalize_number_token(token), encode_integer),
        )
        .otherwise(_map_lookup({"true": "1", "false": "0"}, token))
    )


def _normalize_number_token(token: Column) -> Column:
    return regexp_replace(token, r'"|\\u003', "")


def whole_numbers(values: Column) -> Column:
    """Convert an array of one event's ``integer_value`` strings to ``INTEGER_DECIMAL_TYPE``.

    If any value exceeds 38 digits, the event cannot be stored but must still be validated. In that
    case all oversized values are scaled down together, preserving their signs, their first 20
    digits, their ordering and every ratio below 100.
    """

    def parse_digit_count(value: Column) -> Column:
        return when(value.contains("e"), substring_index(value, "e", -1).cast("long"))

    def decode_values(digit_counts: Column) -> Column:
        def compress_digit_count(digit_count: Column) -> Column:
            leading_positions = flatten(
                transform(digit_counts, lambda n: array(n, n - 1, n - 2))
            )
            retained_positions = F.filter(
                leading_positions,
                lambda pos: pos.between(_STORABLE_DIGITS + 1, digit_count),
            )
            return least(
                digit_count, _STORABLE_DIGITS + size(array_distinct(retained_positions))
            )

        def to_decimal(value: Column, digit_count: Column) -> Column:
            has_overflow = array_max(digit_counts) > _MAX_DIGITS
            target_digits = when(
                has_overflow, compress_digit_count(digit_count)
            ).otherwise(digit_count)
            width = (target_digits + value.startswith("-").cast("int")).cast("int")
            padded = rpad(substring_index(value, "e", 1), width, "0")
            return (
                when(digit_count.isNull(), value)
                .otherwise(padded)
                .cast(INTEGER_DECIMAL_TYPE)
            )

        return zip_with(values, digit_counts, to_decimal)

    return let(transform(values, parse_digit_count), decode_values)
