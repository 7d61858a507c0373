"""The wire format: one tick as a JSON object, either bare or wrapped in the pair ``(LABEL,{...})``.

    {"symbol":"ABC","count":1,"timestamp":"2024-03-31 07:25:00",
     "priceData":{"total":0.0,"close":12.5,"high":12.75,"low":12.25,"open":12.4,"volume":-80.5}}

Keys are case-sensitive, unknown keys are ignored, and duplicate keys take the last value. Every field
except ``priceData`` may be missing or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    instr,
    length,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    when,
)

# Maps each priceData key, in wire order, to its decoded column name.
PRICE_COLUMNS = {
    "total": "total",
    "close": "close_price",
    "high": "high_price",
    "low": "low_price",
    "open": "open_price",
    "volume": "volume",
}

_PAIR_PREFIX_PATTERN = r"\A\([^,{]*,\{"
_BLANK_PATTERN = r"\A[ \t\r\n]*\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_QUOTED_NUMBER_PATTERN = (
    rf'("(?:count|{"|".join(PRICE_COLUMNS)})"\s*:\s*)" *([-+.0-9eE]+) *"'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

_PRICES_TYPE = f"STRUCT<{', '.join(f'{key} DOUBLE' for key in PRICE_COLUMNS)}>"
TICK_TYPE = (
    f"STRUCT<symbol STRING, count INT, timestamp STRING, priceData {_PRICES_TYPE}>"
)


def _is_pair(payload: Column) -> Column:
    return payload.endswith("})") & payload.rlike(_PAIR_PREFIX_PATTERN)


def pair_label(payload: Column) -> Column:
    """Return the label of a ``(LABEL,{...})`` pair, or null for any other payload."""
    return when(_is_pair(payload), substr(substring_index(payload, ",", 1), lit(2)))


def extract_json_object(payload: Column) -> Column:
    """Extract the JSON object from a ``(LABEL,{...})`` pair, leaving other payloads unchanged."""
    comma_pos = instr(payload, ",")
    json_text = substr(payload, comma_pos + 1, length(payload) - comma_pos - 1)
    return when(_is_pair(payload), json_text).otherwise(payload)


def has_quoted_number(text: Column) -> Column:
    """Check whether the count or a price field holds a quoted number, as in ``"close":"1.5"``."""
    return text.rlike(_QUOTED_NUMBER_PATTERN)


def unquote_numbers(text: Column) -> Column:
    """Remove the quotes around numbers in the count and price fields."""
    return regexp_replace(text, _QUOTED_NUMBER_PATTERN, "$1$2")


def _hash_sentinel(text: Column) -> Column:
    """Return the text's hash as a hard-to-forge sentinel, or null if it has no ``]`` that could close the array."""
    return when(text.contains("]"), F.hash(text))


def parse(text: Column) -> Column:
    """Parse JSON text into the struct consumed by `parsed_tick` and `fault`.

    ``from_json`` stops after the first value and ignores trailing content. The text is therefore parsed as
    the middle of a three-element array, which stays intact only if the text is exactly one JSON value.
    The outer elements carry a hash sentinel so that the text cannot close the array and forge them.
    """
    guard = coalesce(
        concat(lit('{"count":'), _hash_sentinel(text).cast("string"), lit("}")),
        lit("null"),
    )
    wrapped = concat(
        lit('{"items":['), guard, lit(","), text, lit(","), guard, lit("]}")
    )
    return from_json(
        wrapped, f"items ARRAY<{TICK_TYPE}>, flawed STRING", _STRICT_JSON_OPTIONS
    )


def parsed_tick(parsed: Column) -> Column:
    """Return the tick struct with wire field names and no defaults. Only meaningful where `fault` is null."""
    return get(parsed["items"], 1)


def _is_single_json_value(text: Column, items: Column) -> Column:
    first_intact, last_intact = (
        get(items, index)["count"].eqNullSafe(_hash_sentinel(text)) for index in (0, 2)
    )
    return (size(items) == 3) & first_intact & last_intact


def _is_valid_with_duplicate_keys(text: Column, tick: Column) -> Column:
    """Check whether a record flagged as corrupt is valid once duplicate keys take their last value.

    The syntax must be valid and each key's last value must have the right type. The few corrupt records are
    reparsed with every value as a string, after prefixing JSON strings with ``_`` to distinguish "1" from 1.
    """
    prefixed = regexp_replace(text, _JSON_STRING_PATTERN, '"_$1"')
    reparsed = from_json(
        prefixed,
        "_count STRING, _priceData STRING, flawed STRING",
        _STRICT_JSON_OPTIONS,
    )
    prices = from_json(
        reparsed["_priceData"], ", ".join(f"_{key} STRING" for key in PRICE_COLUMNS)
    )
    count_valid = reparsed["_count"].eqNullSafe(tick["count"].cast("string"))
    all_numeric = to_json(prices).rlike(r'\A\{("\w+":"[-+.0-9E]+",?)*\}\z')
    prices_valid = reparsed["_priceData"].isNull() | (
        reparsed["_priceData"].startswith("{") & all_numeric
    )
    return reparsed["flawed"].isNull() & count_valid & prices_valid


def fault(text: Column, parsed: Column) -> Column:
    """Return the validation error ('empty', 'malformed' or 'no_price_data'), or null for a valid payload."""
    tick = parsed_tick(parsed)
    prices = tick["priceData"]
    is_single_object = _is_single_json_value(text, parsed["items"]) & tick.isNotNull()
    all_finite = greatest(
        lit(0.0), *(F.abs(prices[key]) for key in PRICE_COLUMNS)
    ) < float("inf")
    is_well_formed = parsed["flawed"].isNull() | _is_valid_with_duplicate_keys(
        text, tick
    )
    return (
        when(
            is_single_object & all_finite & is_well_formed,
            when(prices.isNull(), "no_price_data"),
        )
        .when(text.isNull() | text.rlike(_BLANK_PATTERN), "empty")
        .otherwise("malformed")
    )


def event_time(timestamp: Column) -> Column:
    """Parse a timestamp in the exact format yyyy-MM-dd HH:mm:ss, returning null for anything else."""
    return when(
        timestamp.rlike(_TIMESTAMP_PATTERN), timestamp.try_cast("timestamp_ntz")
    )


def with_default(column: str, value: str) -> str:
    """Return SQL that normalizes a price field for all metrics: null becomes 0 and volume is made absolute."""
    value_sql = f"abs({value})" if column == "volume" else value
    return f"coalesce({value_sql}, 0D) AS {column}"


def to_json_text() -> Column:
    """Serialize the columns of a decoded tick as compact wire JSON."""
    tick = struct(
        "symbol",
        col("tick_count").alias("count"),
        substring_index(col("event_time").cast("string"), ".", 1).alias("timestamp"),
        struct(
            *(col(column).alias(key) for key, column in PRICE_COLUMNS.items())
        ).alias("priceData"),
    )
    return to_json(tick, {"ignoreNullFields": "false"})


def to_pair_text(label: Column, value: Column) -> Column:
    """Format a pair as ``(label,value)``, writing a null label as ``null``."""
    return concat(
        lit("("), coalesce(label, lit("null")), lit(","), value.cast("string"), lit(")")
    )
