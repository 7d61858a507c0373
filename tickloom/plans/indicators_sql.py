"""DuckDB reference queries for `tickloom.plans.indicators`, excluding recursive and approximate calculations."""

from tickloom.plans.shared_sql import (
    CLOSES_CTE,
    QUOTED_CTE,
    TIMED_CTE,
    cast_to_decimal,
    windowed_subquery,
)

OHLC_CANDLES = f"""
WITH {QUOTED_CTE}
SELECT bar_minutes, time_bucket(to_minutes(bar_minutes), event_time, TIMESTAMP '1970-01-01') AS bar_start, symbol,
       count(*) AS n, first(open_price ORDER BY event_time, tick_id) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, last(close_price ORDER BY event_time, tick_id) AS close_price,
       sum({cast_to_decimal("volume")})::DOUBLE AS volume
FROM (SELECT *, unnest([5, 60, 1440]) AS bar_minutes FROM quoted WHERE least(open_price, high_price, low_price) > 0)
GROUP BY 1, 2, 3
"""

VOLUME_ROLLUP = f"""
WITH {TIMED_CTE}
SELECT CASE grouping(event_date, symbol, feed_id)
           WHEN 0 THEN 'day_symbol_feed' WHEN 1 THEN 'day_symbol' WHEN 2 THEN 'day_feed' WHEN 3 THEN 'day'
           WHEN 5 THEN 'symbol' ELSE 'all' END AS grain,
       event_date, symbol, feed_id, count(*) AS n, sum(volume) AS volume, sum(close_price * volume) AS turnover,
       count(DISTINCT date_trunc('minute', event_time)) AS active_minutes
FROM (SELECT *, event_time::DATE AS event_date FROM timed)
GROUP BY GROUPING SETS (
    (event_date, symbol, feed_id), (event_date, symbol), (event_date, feed_id), (event_date), (symbol), ())
HAVING n > 0
"""

RUNNING_VWAP = f"""
WITH {QUOTED_CTE},
    sums AS (
        SELECT window_start, window_end, symbol, sum(volume) AS volume, sum(close_price * volume) AS turnover
        FROM {windowed_subquery("quoted", 10, 10)} GROUP BY 1, 2, 3)
SELECT window_start, window_end, symbol, volume, turnover / nullif(volume, 0) AS vwap,
       sum(volume) OVER so_far AS day_volume, sum(turnover) OVER so_far / nullif(day_volume, 0) AS day_vwap
FROM sums
WINDOW so_far AS (PARTITION BY symbol, window_start::DATE ORDER BY window_start)
"""

MINUTE_GAP_FILL = f"""
WITH {CLOSES_CTE}
SELECT symbol, minute_start + to_minutes(age) AS minute_start, arg_min(close_price, age) AS close_price,
       min(age)::INTEGER AS stale_minutes
FROM (SELECT *, unnest(range(11)) AS age FROM closes)
GROUP BY 1, 2
"""

BOLLINGER_BANDS = f"""
WITH {CLOSES_CTE}
SELECT symbol, minute_start, close_price, avg(close_price) OVER recent AS middle_band,
       middle_band + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       middle_band - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM closes
WINDOW recent AS (PARTITION BY symbol ORDER BY minute_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
"""

CROSSOVER_SWEEP = f"""
WITH {CLOSES_CTE},
    tried AS (
        SELECT *, unnest([30, 60]) AS slow_length FROM (SELECT *, unnest([5, 10, 20]) AS fast_length FROM closes)),
    checked AS (
        SELECT *, lead(close_price) OVER series / close_price AS ratio,
               row_number() OVER series >= slow_length
               AND sum({cast_to_decimal("close_price")}) OVER (series ROWS fast_length - 1 PRECEDING) * slow_length
                 > sum({cast_to_decimal("close_price")}) OVER (series ROWS slow_length - 1 PRECEDING) * fast_length AS is_in
        FROM tried
        WINDOW series AS (PARTITION BY symbol, fast_length, slow_length ORDER BY minute_start)),
    steps AS (
        SELECT *, lag(is_in, 1, false) OVER (PARTITION BY symbol, fast_length, slow_length ORDER BY minute_start)
                  AS was_in
        FROM checked)
SELECT symbol, fast_length, slow_length, count(*) FILTER (is_in AND NOT was_in) AS entries,
       count(ratio) FILTER (is_in) AS held, coalesce(product(ratio) FILTER (is_in), 1) AS growth
FROM steps
GROUP BY 1, 2, 3
HAVING count(*) > slow_length
"""

BEST_SINGLE_TRADE = f"""
WITH {CLOSES_CTE},
    prices AS (SELECT *, minute_start::DATE AS event_date, {cast_to_decimal("close_price")} AS price FROM closes),
    sales AS (
        SELECT *, min(price) OVER (PARTITION BY symbol, event_date ORDER BY minute_start
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low
        FROM prices),
    best AS (
        SELECT * FROM sales WHERE low IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, event_date ORDER BY price - low DESC, minute_start) = 1)
SELECT symbol, event_date, min(buy.minute_start) AS buy_minute, best.minute_start AS sell_minute,
       low::DOUBLE AS buy_price, best.price::DOUBLE AS sell_price, (best.price - low)::DOUBLE AS gain
FROM best JOIN prices buy USING (symbol, event_date)
WHERE buy.price = low
GROUP BY ALL
"""

DAILY_RISK = f"""
WITH {CLOSES_CTE},
    steps AS (
        SELECT *, ln(close_price / lag(close_price) OVER so_far) AS step, max(close_price) OVER so_far AS peak
        FROM closes
        WINDOW so_far AS (PARTITION BY symbol, minute_start::DATE ORDER BY minute_start))
SELECT symbol, minute_start::DATE AS event_date, count(step) AS step_count, sqrt(sum(step * step)) AS volatility,
       list_sort(list(step) FILTER (step IS NOT NULL))[(count(step) + 19) // 20] AS bad_step,
       max((peak - close_price) / peak) AS max_drawdown
FROM steps
GROUP BY 1, 2
HAVING step_count > 0
"""
