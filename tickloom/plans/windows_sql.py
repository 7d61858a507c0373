"""DuckDB SQL equivalents of the results of `tickloom.plans.windows`."""

from tickloom.plans.shared_sql import (
    FEED_QUOTES_CTE,
    FIELD_SUMS,
    QUOTED_CTE,
    TIMED_CTE,
    cast_to_decimal,
    windowed_subquery,
    window_sums_subquery,
)


def _mean(field: str, condition: str = "true") -> str:
    return f"(sum({cast_to_decimal(field)}) FILTER ({condition}))::DOUBLE / count(*) FILTER ({condition})"


SYMBOL_SUMS = f"WITH {TIMED_CTE} SELECT symbol, count(*) AS n, {FIELD_SUMS} FROM priced GROUP BY symbol"

WINDOW_SUMS = f"""
WITH {TIMED_CTE}
SELECT window_start, window_end, symbol, count(*) AS n, {FIELD_SUMS} FROM {windowed_subquery("timed", 10, 5)} GROUP BY 1, 2, 3
"""

SMA = f"WITH {TIMED_CTE} SELECT window_start, window_end, symbol, n, avg_close FROM {window_sums_subquery('timed', 10, 5)}"

CONSENSUS_SMA = f"""
WITH {FEED_QUOTES_CTE}
SELECT window_start, window_end, symbol, count(*) AS minutes, sum(feeds)::BIGINT AS quotes,
       avg(twice_median) / 2 AS avg_close
FROM {windowed_subquery("cells", 10, 5, "minute_start")}
GROUP BY 1, 2, 3
"""

WINDOW_PROFIT = f"WITH {TIMED_CTE} SELECT window_start, window_end, symbol, n, profit FROM {window_sums_subquery('timed', 10, 5)}"

VOLUME = f"WITH {TIMED_CTE} SELECT window_start, window_end, symbol, n, volume FROM {window_sums_subquery('timed', 10, 10)}"

WINDOW_AVERAGES = f"""
WITH {TIMED_CTE}
SELECT window_start, window_end, symbol, count(*) AS n, {_mean("close_price")} AS avg_close,
       {_mean("open_price")} AS avg_open, {_mean("high_price")} AS avg_high, {_mean("low_price")} AS avg_low
FROM {windowed_subquery("timed", 10, 5)}
GROUP BY 1, 2, 3
"""

UNEVEN_WINDOW_PROFIT = f"""
WITH {TIMED_CTE}
SELECT window_start, window_end, symbol, n, avg_close, avg_open, profit FROM {window_sums_subquery("timed", 10, 4)}
"""

GAP_WINDOW_SMA = f"""
WITH {TIMED_CTE}
SELECT window_start, window_end, symbol, n, avg_close FROM {window_sums_subquery("timed", 5, 5)} WHERE minute(window_end) % 15 = 0
"""

LONG_WINDOW_SMA = f"""
WITH {TIMED_CTE},
    reach AS (SELECT *, unnest(range(0, 1440, 5)) AS age FROM {window_sums_subquery("timed", 5, 5)})
SELECT window_end + to_minutes(age) AS window_end, symbol, sum(n)::BIGINT AS n_day,
       sum(close_sum)::DOUBLE / sum(n) AS sma_day,
       (sum(close_sum) FILTER (age < 60))::DOUBLE / sum(n) FILTER (age < 60) AS sma_hour,
       (sum(close_sum) FILTER (age < 10))::DOUBLE / sum(n) FILTER (age < 10) AS sma_ten,
       sum(volume_sum)::DOUBLE AS volume_day
FROM reach
GROUP BY 1, 2
"""

ARRIVAL_EVENT_DRIFT = f"""
WITH {TIMED_CTE},
    both_clocks AS (
        SELECT *, true AS by_event FROM {windowed_subquery("timed", 10, 5)}
        UNION ALL SELECT *, false FROM {windowed_subquery("timed", 10, 5, "arrival_time")})
SELECT window_start, window_end, symbol, count(*) FILTER (by_event) AS n_event,
       count(*) FILTER (NOT by_event) AS n_arrival,
       count(*) FILTER (NOT by_event AND event_time >= window_start AND event_time < window_end) AS n_both,
       {_mean("close_price", "by_event")} AS sma_event, {_mean("close_price", "NOT by_event")} AS sma_arrival
FROM both_clocks
GROUP BY 1, 2, 3
HAVING n_both < n_event OR n_both < n_arrival
"""

TICK_SMA_ASOF = f"""
WITH {QUOTED_CTE}, averages AS {window_sums_subquery("quoted", 10, 5)}
SELECT tick_id, t.symbol, event_time, close_price, window_end, avg_close,
       close_price / nullif(avg_close, 0) AS price_ratio
FROM quoted t ASOF LEFT JOIN averages a ON t.symbol = a.symbol AND t.event_time >= a.window_end
"""
