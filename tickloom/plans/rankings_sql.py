"""DuckDB SQL equivalents of the plans in `tickloom.plans.rankings`."""

from tickloom.plans.shared_sql import (
    PROFIT_RANK,
    QUOTED_CTE,
    TIMED_CTE,
    VOLUME_RANK,
    window_sums_subquery,
)

_SLIDING_SUMS_CTE = f"{TIMED_CTE}, sums AS {window_sums_subquery('timed', 10, 5)}"
_TUMBLING_SUMS_CTE = f"{TIMED_CTE}, sums AS {window_sums_subquery('timed', 10, 10)}"

PROFIT_RANKED = f"WITH {_SLIDING_SUMS_CTE} SELECT window_start, window_end, symbol, n, profit, {PROFIT_RANK} AS rank FROM sums"

VOLUME_RANKED = f"""
WITH {_TUMBLING_SUMS_CTE},
    ranked AS (
        SELECT *, {VOLUME_RANK} AS rank, nullif(sum(volume_sum) OVER (PARTITION BY window_start), 0)::DOUBLE AS market
        FROM sums)
SELECT window_start, window_end, symbol, volume, rank, volume / market AS share,
       (sum(volume_sum) OVER (PARTITION BY window_start ORDER BY rank))::DOUBLE / market AS running_share
FROM ranked
"""

BEST_PROFIT = f"""
SELECT window_start, window_end, max(symbol) FILTER (rank = 1) AS symbol, max(profit) FILTER (rank = 1) AS profit,
       max(symbol) FILTER (rank = 2) AS second_symbol, max(profit) FILTER (rank = 2) AS second_profit,
       count(*) AS symbol_count
FROM ({PROFIT_RANKED})
GROUP BY 1, 2
"""

BEST_VOLUME = f"""
WITH {_TUMBLING_SUMS_CTE}
SELECT window_start, window_end, symbol, volume, n,
       (sum(volume_sum) OVER (PARTITION BY window_start))::DOUBLE AS market_volume
FROM sums
QUALIFY {VOLUME_RANK} = 1
"""

BUY_CANDIDATES = f"""
WITH {_SLIDING_SUMS_CTE}
SELECT window_start, window_end, symbol, avg_close, profit, volume,
       {PROFIT_RANK} AS profit_rank, {VOLUME_RANK} AS volume_rank
FROM sums
QUALIFY profit > 0 AND greatest(profit_rank, volume_rank) <= ceil(count(*) OVER (PARTITION BY window_start) / 5)
"""

WATCHLIST_PICKS = f"""
WITH {_SLIDING_SUMS_CTE}, members AS (SELECT DISTINCT watchlist_id, unnest(symbols) AS symbol FROM watchlists)
SELECT watchlist_id, window_start, window_end, count(*)::INTEGER AS quoted,
       first(symbol ORDER BY profit_key DESC, symbol) AS profit_symbol, max(profit) AS profit,
       first(symbol ORDER BY volume_sum DESC, symbol) AS volume_symbol, max(volume) AS volume
FROM members JOIN sums USING (symbol)
GROUP BY 1, 2, 3
"""

LEADER_STREAKS = f"""
WITH marked AS (
        SELECT *, lag(symbol) OVER w IS DISTINCT FROM symbol
                  OR lag(window_start) OVER w IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS begins
        FROM ({PROFIT_RANKED}) WHERE rank = 1
        WINDOW w AS (ORDER BY window_start)),
    numbered AS (SELECT *, count(*) FILTER (begins) OVER (ORDER BY window_start) AS streak FROM marked)
SELECT min(window_start) AS streak_start, max(window_end) AS streak_end, symbol, count(*) AS window_count,
       max(profit) AS peak_profit
FROM numbered
GROUP BY streak, symbol
"""

RANK_MOVERS = f"""
WITH ranked AS ({VOLUME_RANKED})
SELECT r.window_start, r.window_end,
       row_number() OVER (PARTITION BY r.window_start ORDER BY p.rank - r.rank DESC, r.rank)::INTEGER AS place,
       r.symbol, r.rank, p.rank AS previous_rank, r.volume
FROM ranked r JOIN ranked p ON p.window_end = r.window_start AND p.symbol IS NOT DISTINCT FROM r.symbol
WHERE p.rank > r.rank
QUALIFY place <= 3
"""

_GROWTH_CTE = f"""{QUOTED_CTE},
    tradable AS (SELECT * FROM quoted WHERE open_price > 0),
    sums AS {window_sums_subquery("tradable", 10, 10)},
    grown AS (
        SELECT s.*, later.avg_close / nullif(s.avg_close, 0) AS growth
        FROM sums s LEFT JOIN sums later ON later.symbol = s.symbol AND later.window_start = s.window_end),
    ranked AS (
        SELECT *, {PROFIT_RANK} AS profit_rank, {VOLUME_RANK} AS volume_rank,
               avg(growth) OVER (PARTITION BY window_start) AS field_growth
        FROM grown)"""

LEADER_FOLLOWUP = f"""
WITH {_GROWTH_CTE}
SELECT window_start, window_end, 'profit' AS pick_rule, symbol, growth, field_growth FROM ranked WHERE profit_rank = 1
UNION ALL SELECT window_start, window_end, 'volume', symbol, growth, field_growth FROM ranked WHERE volume_rank = 1
"""

RANKING_BACKTEST = f"""
WITH {_GROWTH_CTE},
    picked AS (
        SELECT 'profit' AS pick_rule, * FROM ranked WHERE profit_rank <= 3
        UNION ALL SELECT 'volume', * FROM ranked WHERE volume_rank <= 3),
    outcomes AS (
        SELECT p.pick_rule, p.window_start, p.window_end, count(*) AS picks, count(*) - count(held.symbol) AS bought,
               avg(coalesce(p.growth, 1) * if(held.symbol IS NULL, 0.9995, 1)) AS growth
        FROM picked p LEFT JOIN picked held
             ON held.pick_rule = p.pick_rule AND held.symbol = p.symbol AND held.window_end = p.window_start
        GROUP BY 1, 2, 3)
SELECT *, product(growth) OVER (PARTITION BY pick_rule ORDER BY window_start) AS equity FROM outcomes
"""

MARKET_BREADTH = f"""
WITH {_TUMBLING_SUMS_CTE},
    windows AS (
        SELECT window_start, window_end,
               count(*) FILTER (profit > 0) AS gainers, count(*) FILTER (profit < 0) AS losers,
               count(*) FILTER (profit = 0) AS flat,
               coalesce(sum(volume_sum) FILTER (profit > 0), 0)::DOUBLE AS up_volume,
               coalesce(sum(volume_sum) FILTER (profit < 0), 0)::DOUBLE AS down_volume
        FROM sums GROUP BY 1, 2)
SELECT *, (sum(gainers - losers) OVER (ORDER BY window_start))::BIGINT AS advance_line FROM windows
"""
