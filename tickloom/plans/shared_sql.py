"""Shared CTEs and SQL fragments used by the ``*_sql`` modules to build DuckDB queries."""

from __future__ import annotations

_PRICE_FIELDS = (
    "total",
    "close_price",
    "high_price",
    "low_price",
    "open_price",
    "volume",
)


def cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(30, 6))"


def floor_to(time_col: str, minutes: int) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {time_col}, TIMESTAMP '1970-01-01')"


def windowed_subquery(
    source: str, window_minutes: int, slide_minutes: int, time_col: str = "event_time"
) -> str:
    """Build a subquery that emits each source row once for every window that contains it."""
    return f"""(
        SELECT *, window_start + INTERVAL {window_minutes} MINUTE AS window_end
        FROM (SELECT *, {floor_to(time_col, slide_minutes)} - to_minutes(unnest(range(0, {window_minutes}, {slide_minutes}))) AS window_start
              FROM {source})
        WHERE {time_col} < window_start + INTERVAL {window_minutes} MINUTE)"""


def window_sums_subquery(
    source: str, window_minutes: int, slide_minutes: int, time_col: str = "event_time"
) -> str:
    """Build a subquery of sums and measures per window and symbol, with ``profit_key`` as an exact sort key."""
    profit_sum_expr = f"(sum({cast_to_decimal('close_price')}) - sum({cast_to_decimal('open_price')}))"
    return f"""(
        SELECT window_start, window_end, symbol, count(*) AS n,
               sum({cast_to_decimal('close_price')}) AS close_sum, sum({cast_to_decimal('open_price')}) AS open_sum,
               sum({cast_to_decimal('volume')}) AS volume_sum, sum({cast_to_decimal('volume')})::DOUBLE AS volume,
               close_sum::DOUBLE / n AS avg_close, open_sum::DOUBLE / n AS avg_open,
               {profit_sum_expr}::DOUBLE / n AS profit,
               CAST({profit_sum_expr} * 1000000 AS HUGEINT) * 1000000000000 // n AS profit_key
        FROM {windowed_subquery(source, window_minutes, slide_minutes, time_col)}
        GROUP BY window_start, window_end, symbol)"""


def rank_by(sort_key: str, partition_by: str = "window_start") -> str:
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {sort_key} DESC, symbol NULLS FIRST) AS INTEGER)"


PROFIT_RANK = rank_by("profit_key")
VOLUME_RANK = rank_by("volume_sum")

FIELD_SUMS = ", ".join(
    f"sum({cast_to_decimal(field)})::DOUBLE AS {field if field == 'volume' else 'sum_' + field.removesuffix('_price')}"
    for field in _PRICE_FIELDS
)

IS_ON_TIME = "arrival_time BETWEEN event_time AND event_time + INTERVAL 10 MINUTE"


def flattened_subquery(source: str) -> str:
    """Build a subquery that flattens ticks with price data, filling defaults and taking absolute volume."""
    price_columns = ", ".join(
        f"coalesce(price_data.{field}, 0) AS {field}" for field in _PRICE_FIELDS[:-1]
    )
    return f"""(
        SELECT * EXCLUDE (price_data), {price_columns}, coalesce(abs(price_data.volume), 0) AS volume
        FROM {source} WHERE price_data IS NOT NULL)"""


TIMED_CTE = f"""
    priced AS {flattened_subquery("ticks")},
    timed AS (SELECT * FROM priced WHERE event_time IS NOT NULL)"""

ON_TIME_CTE = f"""{TIMED_CTE},
    punctual AS (SELECT * FROM timed WHERE {IS_ON_TIME})"""

QUOTED_CTE = f"""{TIMED_CTE},
    quoted AS (SELECT DISTINCT * FROM timed WHERE symbol IS NOT NULL AND close_price > 0)"""

FEED_QUOTES_CTE = f"""{QUOTED_CTE},
    quotes AS (
        SELECT tick_id, feed_id, symbol, date_trunc('minute', event_time) AS minute_start, close_price
        FROM quoted WHERE feed_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY feed_id, symbol, minute_start
                                   ORDER BY arrival_time DESC, tick_id DESC) = 1),
    cells AS (
        SELECT symbol, minute_start, count(*) AS feeds, list_sort(list({cast_to_decimal("close_price")})) AS prices,
               prices[(feeds + 1) // 2] + prices[feeds // 2 + 1] AS twice_median
        FROM quotes GROUP BY symbol, minute_start)"""

CLOSES_CTE = f"""{QUOTED_CTE},
    closes AS (
        SELECT symbol, date_trunc('minute', event_time) AS minute_start, close_price
        FROM quoted
        QUALIFY row_number() OVER (PARTITION BY symbol, minute_start ORDER BY event_time DESC, tick_id DESC) = 1)"""

RETURNS_CTE = f"""{CLOSES_CTE},
    returns AS (
        SELECT c.symbol, c.minute_start, ln(c.close_price / p.close_price) AS log_return
        FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.minute_start = c.minute_start - INTERVAL 1 MINUTE)"""


def decoded(source: str) -> str:
    """Build a subquery that decodes ``payload`` into tick columns and ``fault``. Assumes no duplicate JSON keys."""
    json_paths = {
        field: f"'$.priceData.{field.removesuffix('_price')}'"
        for field in _PRICE_FIELDS
    }
    numeric_exprs = {
        field: f"TRY_CAST(json_extract_string(doc, {path}) AS DOUBLE)"
        for field, path in json_paths.items()
    }
    has_invalid_price = " OR ".join(
        f"json_type(doc, {json_paths[field]}) NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT') OR NOT isfinite({expr})"
        for field, expr in numeric_exprs.items()
    )
    price_columns = ", ".join(
        f"coalesce({numeric_exprs[field]}, 0) AS {field}"
        for field in _PRICE_FIELDS[:-1]
    )
    return rf"""(
        SELECT * EXCLUDE (doc, text, is_pair),
               CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
                    WHEN doc IS NULL OR json_type(doc) <> 'OBJECT'
                      OR json_type(doc, '$.priceData') NOT IN ('NULL', 'OBJECT')
                      OR json_type(doc, '$.count') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                      OR TRY_CAST(doc ->> '$.count' AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
                      OR {has_invalid_price} THEN 'malformed'
                    WHEN coalesce(json_type(doc, '$.priceData'), 'NULL') = 'NULL' THEN 'no_price_data' END AS fault,
               CASE WHEN is_pair THEN split_part(payload, ',', 1)[2:] END AS pair_label,
               doc ->> '$.symbol' AS symbol,
               coalesce(TRY_CAST(doc ->> '$.count' AS INTEGER), 1) AS tick_count,
               CASE WHEN regexp_full_match(doc ->> '$.timestamp', '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(doc ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') END AS event_time,
               {price_columns}, coalesce(abs({numeric_exprs["volume"]}), 0) AS volume
        FROM (SELECT *, regexp_full_match(payload, '(?s)\([^,{{]*,\{{.*\}}\)') AS is_pair,
                     CASE WHEN is_pair THEN payload[strpos(payload, ',') + 1:-2] ELSE payload END AS text,
                     CASE WHEN json_valid(text) THEN text END AS doc
              FROM {source}))"""


DECODED_CTE = f"""
    decoded AS {decoded("tick_messages")},
    valid AS (SELECT * FROM decoded WHERE fault IS NULL)"""
