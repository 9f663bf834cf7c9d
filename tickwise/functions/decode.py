"""Token-level decoding of JSON tick text.

A tick value is parsed once, with every field kept as a VARIANT, so that each field's JSON
token type survives: a quoted "1.5" stays a string while 1.5 stays a number, and NaN or
Infinity literals parse (as text) instead of failing the whole record. The checks below
then follow the validation rules of the tick topic, in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwise.functions.numeric import PRICE, PRICE_LIMIT
from tickwise.functions.timeutil import parse_iso_instant

TICK_TOKENS = "symbol VARIANT, price VARIANT, volume VARIANT, event_time VARIANT, source VARIANT"

# Reasons a record is not a valid tick, in the order they are checked.
NOT_JSON = "not_json"
BAD_SYMBOL = "bad_symbol"
BAD_PRICE = "bad_price"
BAD_VOLUME = "bad_volume"
BAD_EVENT_TIME = "bad_event_time"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")


FIELDS = ("symbol", "price", "volume", "event_time", "source")


# JSON parsers stop at the end of the first value and ignore what follows it. So a text is parsed
# as the first element of an array that ends in a marker: the marker is the second element
# exactly if the text is one value. It holds a hash of the text, so that no text can bring its own.
END = "_end"


def _in_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))


def parse_object(text: Column, fields: str) -> Column:
    """Array whose first element is a struct of the named fields. This parser accepts NaN and
    Infinity literals and repeated keys (the last one wins)."""
    return F.from_json(_in_array(text), f"array<struct<{fields}, {END} VARIANT>>", {"allowSingleQuotes": "false"})


def object_in(parsed: Column, text: Column) -> Column:
    """`text` was one JSON object, given its `parse_object`."""
    ends = F.try_variant_get(F.get(parsed, F.lit(1)).getField(END), "$", "long") == F.xxhash64(text)
    return F.coalesce(ends, F.lit(False)) & starts_object(text)


def strict_parse(text: Column) -> Column:
    """VARIANT array whose first element is the value; null unless it is strict JSON without
    repeated keys. It is the cheaper parse, so it is tried first."""
    return F.try_parse_json(_in_array(text))


def field_token(strict: Column, lenient: Column, name: str) -> Column:
    """A field of the strictly parsed value or, when that failed, of the lenient parse."""
    return F.coalesce(F.try_variant_get(strict, f"$[0].{name}", "variant"), F.get(lenient, F.lit(0)).getField(name))


def object_check(strict: Column, lenient: Column, text: Column) -> Column:
    """The value was one JSON object, in valid UTF-8, under either parse."""
    one = (F.try_variant_get(strict, f"$[1].{END}", "long") == F.xxhash64(text)) & starts_object(text)
    return F.coalesce((one | object_in(lenient, text)) & F.is_valid_utf8(text), F.lit(False))


def token_type(token: Column) -> Column:
    """Variant type name of a token: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID..."""
    return F.schema_of_variant(token)


def starts_object(text: Column) -> Column:
    """The text's first character other than JSON white space opens an object."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def is_number(kind: Column) -> Column:
    """The variant type name is a JSON number's."""
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL(")


_NUMBER_SYMBOL = r'"symbol"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def symbol_text(token: Column, kind: Column, text: Column) -> Column:
    """A string token as is, a number token as its literal JSON text, anything else null.

    A parsed number has lost its spelling (1.50 would become 1.5), so the literal is read from the
    value text: the first number under the key "symbol" that equals the parsed one, as other
    objects in the value can have that key too. Only the rare numeric symbols pay for that."""
    parsed = F.try_variant_get(token, "$", "double")
    literals = F.filter(F.regexp_extract_all(text, F.lit(_NUMBER_SYMBOL), F.lit(1)), lambda x: x.try_cast("double") == parsed)
    return (F.when(kind == "STRING", F.try_variant_get(token, "$", "string"))
            .when(is_number(kind), F.coalesce(F.get(literals, F.lit(0)), F.try_variant_get(token, "$", "string"))))


def rounded_number(token: Column) -> Column:
    """The token's number rounded half away from zero to four places."""
    return F.try_variant_get(token, "$", "decimal(38,4)")


def price_value(rounded: Column, kind: Column) -> Column:
    """An unquoted finite number, given its `rounded_number`, if that is below 10^8 in magnitude;
    else null. NaN and Infinity literals are not numbers to the variant parser, and a quoted
    number is a string, so both fail."""
    return F.when(is_number(kind) & (F.abs(rounded) < F.lit(PRICE_LIMIT)), rounded.cast(PRICE))


def volume_value(token: Column, kind: Column) -> Column:
    """An unquoted integer literal within 32-bit signed range; else null."""
    return F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(token, "$", "int"))


def token_text(token: Column) -> Column:
    return F.try_variant_get(token, "$", "string")


def event_time_value(text: Column, kind: Column) -> Column:
    """UTC instant of an ISO 8601 date-time string token, given its `token_text`; else null."""
    return F.when(kind == "STRING", parse_iso_instant(text))


def string_value(token: Column, kind: Column) -> Column:
    """The token's text when it is a JSON string; else null."""
    return F.when(kind == "STRING", F.try_variant_get(token, "$", "string"))


def first_failure(object_ok: Column, symbol: Column, price: Column, volume: Column, event_time: Column) -> Column:
    """Name of the first failing check, or null for a valid tick."""
    return (
        F.when(~object_ok, F.lit(NOT_JSON))
        .when(symbol.isNull(), F.lit(BAD_SYMBOL))
        .when(price.isNull(), F.lit(BAD_PRICE))
        .when(volume.isNull(), F.lit(BAD_VOLUME))
        .when(event_time.isNull(), F.lit(BAD_EVENT_TIME))
    )
