"""DuckDB reference queries for `tickloom.plans.archive`."""

from tickloom.plans import windows_sql
from tickloom.plans.shared_sql import (
    TIMED_CTE,
    cast_to_decimal,
    flattened_subquery,
    window_sums_subquery,
)

_REVISED_CTE = """
    originals AS (SELECT DISTINCT * FROM ticks),
    newest AS (
        SELECT * FROM tick_revisions
        QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY revised_at DESC, revision_id DESC) = 1),
    revised AS (
        SELECT tick_id, 'kept' AS origin, NULL::BIGINT AS revision_id, feed_id, symbol, event_time, price_data
        FROM originals ANTI JOIN newest USING (tick_id)
        UNION ALL
        SELECT tick_id, if(tick_id IN (SELECT tick_id FROM ticks), 'updated', 'inserted'), revision_id,
               feed_id, symbol, event_time, price_data
        FROM newest WHERE NOT withdrawn)"""

WINDOW_SUMS_MERGE = windows_sql.WINDOW_SUMS

REVISION_MERGE = f"""
WITH {_REVISED_CTE} SELECT * EXCLUDE (price_data), price_data.close_price, price_data.volume FROM revised
"""

REVISION_WINDOW_REFRESH = f"""
WITH {_REVISED_CTE}
SELECT coalesce(o.window_start, r.window_start) AS window_start, coalesce(o.window_end, r.window_end) AS window_end,
       coalesce(o.symbol, r.symbol) AS symbol, coalesce(o.n, 0) AS old_n, coalesce(r.n, 0) AS new_n,
       o.avg_close AS old_avg_close, r.avg_close AS new_avg_close, o.profit AS old_profit, r.profit AS new_profit
FROM {window_sums_subquery(flattened_subquery("originals"), 10, 5)} o
FULL JOIN {window_sums_subquery(flattened_subquery("revised"), 10, 5)} r
    ON o.window_start = r.window_start AND o.symbol IS NOT DISTINCT FROM r.symbol
WHERE o.n IS DISTINCT FROM r.n OR o.close_sum <> r.close_sum OR o.open_sum <> r.open_sum
"""

ARCHIVE_COMPACTION = f"""
WITH {TIMED_CTE},
    marked AS (
        SELECT *, row_number() OVER (PARTITION BY feed_id, symbol, event_time
                                     ORDER BY arrival_time DESC, tick_id DESC) = 1 AS is_kept
        FROM timed)
SELECT event_time::DATE AS event_date, symbol, count(*) FILTER (is_kept) AS kept,
       count(*) - count(DISTINCT tick_id) AS copies, count(DISTINCT tick_id) - kept AS superseded,
       (sum({cast_to_decimal("volume")}) FILTER (is_kept))::DOUBLE AS volume
FROM marked
GROUP BY 1, 2
"""
