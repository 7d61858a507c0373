"""DuckDB SQL equivalents of the final results of `tickloom.plans.streams`."""

from tickloom.plans.shared_sql import (
    DECODED_CTE,
    IS_ON_TIME,
    PROFIT_RANK,
    ON_TIME_CTE,
    TIMED_CTE,
    VOLUME_RANK,
    cast_to_decimal,
    windowed_subquery,
    window_sums_subquery,
)


def _closed_windows_cte(length: int, slide: int) -> str:
    return f"""{ON_TIME_CTE},
    closed AS (
        SELECT *, count(*) OVER (PARTITION BY window_start) AS symbol_count FROM {window_sums_subquery("punctual", length, slide)}
        WHERE window_end <= (SELECT max(event_time) FROM punctual) - INTERVAL 10 MINUTE)"""


STREAM_SMA_UPSERT = f"""
WITH {TIMED_CTE}
SELECT window_start, window_end, symbol, count(*) AS n, sum({cast_to_decimal("close_price")})::DOUBLE / n AS avg_close,
       max(arrival_time) AS last_arrival
FROM {windowed_subquery("timed", 10, 5)}
GROUP BY 1, 2, 3
"""

STREAM_SMA_APPEND = f"WITH {_closed_windows_cte(10, 5)} SELECT window_start, window_end, symbol, n, avg_close FROM closed"

STREAM_PROFIT_RANKED = f"""
WITH {_closed_windows_cte(10, 5)} SELECT window_start, window_end, symbol, profit, {PROFIT_RANK} AS rank FROM closed
"""

STREAM_VOLUME_RANKED = f"""
WITH {_closed_windows_cte(10, 10)} SELECT window_start, window_end, symbol, n, volume, {VOLUME_RANK} AS rank FROM closed
"""

STREAM_BEST_PROFIT = f"""
WITH {_closed_windows_cte(10, 5)}
SELECT window_start, window_end, symbol, profit, symbol_count FROM closed QUALIFY {PROFIT_RANK} = 1
"""

STREAM_BEST_VOLUME = f"""
WITH {_closed_windows_cte(10, 10)}
SELECT window_start, window_end, symbol, volume, symbol_count FROM closed QUALIFY {VOLUME_RANK} = 1
"""

STREAM_CANDLES = f"""
WITH {ON_TIME_CTE},
    used AS (
        SELECT DISTINCT * FROM punctual
        WHERE symbol IS NOT NULL AND least(open_price, high_price, low_price, close_price) > 0)
SELECT window_start, window_end, symbol, count(*) AS n, first(open_price ORDER BY event_time, tick_id) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY event_time, tick_id) AS close_price, sum({cast_to_decimal("volume")})::DOUBLE AS volume
FROM {windowed_subquery("used", 5, 5)}
WHERE window_end <= (SELECT max(event_time) FROM used) - INTERVAL 10 MINUTE
GROUP BY 1, 2, 3
"""

STREAM_VOLUME_LEADERBOARD = f"""
WITH {TIMED_CTE}
SELECT window_start, window_end, {VOLUME_RANK} AS rank, symbol, volume FROM {window_sums_subquery("timed", 10, 10)} QUALIFY rank <= 5
"""

STREAM_TICK_DEDUP = f"""
WITH {ON_TIME_CTE}
SELECT tick_id, feed_id, symbol, event_time, arrival_time, close_price, volume
FROM punctual
QUALIFY row_number() OVER (PARTITION BY feed_id, symbol, event_time ORDER BY arrival_time, tick_id) = 1
"""

STREAM_LATEST_QUOTE = f"""
WITH {TIMED_CTE}
SELECT symbol, tick_id, feed_id, event_time, close_price, volume,
       min(event_time) OVER (PARTITION BY symbol) AS first_time
FROM timed
WHERE event_time <= arrival_time
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, arrival_time DESC, tick_id DESC) = 1
"""

STREAM_FEED_SESSIONS = """
WITH marked AS (
        SELECT *, arrival_time > lag(arrival_time) OVER (PARTITION BY feed_id ORDER BY arrival_time) + INTERVAL 3 MINUTE
                  AS begins
        FROM ticks WHERE feed_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (begins) OVER (PARTITION BY feed_id ORDER BY arrival_time) AS session FROM marked)
SELECT feed_id, min(arrival_time) AS session_start, max(arrival_time) AS session_end, count(*) AS n,
       count(*) FILTER (arrival_time > event_time + INTERVAL 10 MINUTE) AS late
FROM numbered
GROUP BY feed_id, session
"""

STREAM_SMA_CROSSOVER = f"""
WITH {ON_TIME_CTE}, used AS (SELECT * FROM punctual WHERE symbol IS NOT NULL AND close_price > 0)
SELECT symbol, window_end AS mark_time, if(fast.close_sum * slow.n > slow.close_sum * fast.n, 'buy', 'sell') AS side,
       fast.avg_close AS fast_sma, slow.avg_close AS slow_sma
FROM {window_sums_subquery("used", 10, 5)} fast JOIN {window_sums_subquery("used", 30, 5)} slow USING (symbol, window_end)
WHERE fast.close_sum * slow.n <> slow.close_sum * fast.n
QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY window_end)
"""

STREAM_VOLUME_SPIKES = f"""
WITH {ON_TIME_CTE}
SELECT window_start, window_end, symbol, volume, (sum(volume_sum) OVER past)::DOUBLE / 6 AS baseline
FROM {window_sums_subquery("punctual", 10, 10)}
WINDOW past AS (PARTITION BY symbol ORDER BY window_start
                RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 10 MINUTE PRECEDING)
QUALIFY count(*) OVER past = 6 AND baseline > 0 AND 2 * volume_sum > sum(volume_sum) OVER past
"""

STREAM_WATCHLIST_ALERTS = f"""
SELECT watchlist_id, spikes.*
FROM ({STREAM_VOLUME_SPIKES}) spikes
JOIN (SELECT DISTINCT watchlist_id, unnest(symbols) AS symbol FROM watchlists) USING (symbol)
"""

STREAM_TOPIC_SPREAD = f"""
WITH {DECODED_CTE},
    used AS (SELECT * FROM valid WHERE symbol IS NOT NULL AND close_price > 0 AND {IS_ON_TIME}),
    main_ticks AS (SELECT * FROM used WHERE topic = 'quotes_main'),
    alt_ticks AS (SELECT * FROM used WHERE topic = 'quotes_alt')
SELECT symbol, window_start AS minute_start, coalesce(m.n, 0) AS n_main, coalesce(a.n, 0) AS n_alt,
       m.avg_close AS close_main, a.avg_close AS close_alt,
       (m.close_sum * a.n - a.close_sum * m.n)::DOUBLE / (m.n * a.n) AS spread
FROM {window_sums_subquery("main_ticks", 1, 1)} m FULL JOIN {window_sums_subquery("alt_ticks", 1, 1)} a USING (symbol, window_start)
"""

STREAM_WARM_START = f"""
WITH {TIMED_CTE}, {DECODED_CTE},
    all_ticks AS (
        SELECT symbol, event_time, close_price, true AS live FROM valid
        UNION ALL SELECT symbol, event_time, close_price, false FROM timed)
SELECT window_start, window_end, symbol, count(*) FILTER (live) AS n_live, count(*) FILTER (NOT live) AS n_archive,
       sum({cast_to_decimal("close_price")})::DOUBLE / count(*) AS avg_close
FROM {windowed_subquery("all_ticks", 60, 5)}
GROUP BY 1, 2, 3
HAVING n_live > 0
"""

STREAM_ONLINE_FORECAST = f"""
WITH {ON_TIME_CTE},
    volumes AS (SELECT *, ln(1 + volume) AS log_volume FROM {window_sums_subquery("punctual", 10, 10)} WHERE symbol IS NOT NULL),
    pairs AS (
        SELECT v.*, p.log_volume AS x
        FROM volumes v LEFT JOIN volumes p ON p.symbol = v.symbol AND p.window_end = v.window_start)
SELECT symbol, window_start, log_volume, count(x) OVER known AS pair_count,
       CASE WHEN min(x) OVER known < max(x) OVER known
            THEN regr_intercept(log_volume, x) OVER known + regr_slope(log_volume, x) OVER known * log_volume
       END AS forecast
FROM pairs
WINDOW known AS (ORDER BY window_start)
"""
