"""DuckDB reference queries for `tickloom.plans.audits`."""

from tickloom.plans.shared_sql import (
    FEED_QUOTES_CTE,
    TIMED_CTE,
    cast_to_decimal,
    floor_to,
)

TICK_SANITY_AUDIT = """
WITH counted AS (SELECT *, count(*) AS deliveries FROM ticks GROUP BY ALL),
    named AS (
        SELECT *, price_data.open_price AS o, price_data.high_price AS h, price_data.low_price AS l,
               price_data.close_price AS c, price_data.volume AS v
        FROM counted)
SELECT feed_id, count(*) AS n, sum(deliveries - 1)::BIGINT AS repeated,
       count(*) FILTER (event_time IS NULL) AS no_time,
       count(*) FILTER (event_time > arrival_time) AS future_time,
       count(*) FILTER (symbol IS NULL OR NOT regexp_full_match(symbol, '[A-Z0-9]+')) AS odd_symbol,
       count(*) FILTER (price_data IS NULL) AS no_price_data,
       count(*) FILTER (price_data IS NOT NULL AND o + h + l + c + v IS NULL) AS missing_field,
       count(*) FILTER (o <= 0 OR h <= 0 OR l <= 0 OR c <= 0) AS not_positive,
       count(*) FILTER (o + h + l + c IS NOT NULL AND (o < l OR c < l OR o > h OR c > h)) AS out_of_range,
       count(*) FILTER (v < 0) AS negative_volume
FROM named
GROUP BY feed_id
"""

FEED_LATENESS = """
WITH used AS (
        SELECT DISTINCT tick_id, feed_id, event_time, epoch_us(arrival_time) AS arrival,
               (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay
        FROM ticks WHERE event_time <= arrival_time),
    ordered AS (
        SELECT *, max(event_time) OVER (PARTITION BY feed_id ORDER BY arrival
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM used)
SELECT feed_id, count(*) AS n,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay, count(*) FILTER (delay > 600) AS late,
       count(*) FILTER (event_time < newest) AS out_of_order
FROM ordered
GROUP BY feed_id
"""

LATENESS_TRADEOFF = f"""
WITH {TIMED_CTE},
    per_result AS (
        SELECT wait_minutes, count(*) AS ticks,
               count(*) FILTER (arrival_time > event_time + to_minutes(wait_minutes)) AS missed
        FROM (SELECT *, unnest([1, 2, 5, 10, 30, 60]) AS wait_minutes FROM timed WHERE event_time <= arrival_time)
        GROUP BY wait_minutes, symbol, {floor_to("event_time", 10)})
SELECT wait_minutes, sum(ticks)::BIGINT AS n, sum(missed)::BIGINT AS late, count(*) AS results,
       count(*) FILTER (missed > 0 AND missed < ticks) AS incomplete_results,
       count(*) FILTER (missed = ticks) AS lost_results
FROM per_result
GROUP BY wait_minutes
"""

TICK_GAP_REPORT = f"""
WITH {TIMED_CTE},
    covered AS (SELECT DISTINCT symbol, date_trunc('minute', event_time) AS minute FROM timed WHERE symbol IS NOT NULL),
    active AS (SELECT DISTINCT minute FROM covered),
    gaps AS (
        SELECT symbol, lag(minute) OVER (PARTITION BY symbol ORDER BY minute) + INTERVAL 1 MINUTE AS gap_start,
               minute AS gap_end, date_diff('minute', gap_start, gap_end) AS gap_minutes
        FROM covered)
SELECT *, (SELECT count(*) FROM active WHERE minute >= gap_start AND minute < gap_end) AS market_minutes
FROM gaps
WHERE gap_minutes >= 10
"""

FEED_PRICE_OUTLIERS = f"""
WITH {FEED_QUOTES_CTE}
SELECT quotes.*, twice_median::DOUBLE / 2 AS median_close, feeds
FROM quotes JOIN cells USING (symbol, minute_start)
WHERE feeds >= 3 AND 100 * abs(2 * {cast_to_decimal("close_price")} - twice_median) > twice_median
"""

FEED_COVERAGE = f"""
WITH {FEED_QUOTES_CTE},
    sole AS (SELECT symbol FROM quotes GROUP BY symbol HAVING min(feed_id) = max(feed_id))
SELECT feed_id, count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (symbol IN (SELECT symbol FROM sole)) AS sole_symbols,
       count(*) AS symbol_minutes, count(*) FILTER (feeds = 1) AS sole_symbol_minutes
FROM quotes JOIN cells USING (symbol, minute_start)
GROUP BY feed_id
"""
