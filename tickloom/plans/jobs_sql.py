"""DuckDB SQL equivalents of the plans in `tickloom.plans.jobs`."""

from tickloom.plans.shared_sql import (
    DECODED_CTE,
    IS_ON_TIME,
    PROFIT_RANK,
    TIMED_CTE,
    VOLUME_RANK,
    cast_to_decimal,
    floor_to,
    rank_by,
    window_sums_subquery,
)

SMA_JOB = f"""
WITH {DECODED_CTE}
SELECT window_start, window_end, symbol, n, avg_close FROM {window_sums_subquery("valid", 10, 5, "arrival_time")}
"""

PROFIT_JOB = f"""
WITH {DECODED_CTE}
SELECT window_start, window_end, symbol, n, profit, {PROFIT_RANK} AS rank FROM {window_sums_subquery("valid", 10, 5, "arrival_time")}
"""

VOLUME_JOB = f"""
WITH {DECODED_CTE}
SELECT window_start, window_end, symbol, n, volume, {VOLUME_RANK} AS rank FROM {window_sums_subquery("valid", 5, 5, "arrival_time")}
"""

EVENT_TIME_JOB = f"""
WITH {DECODED_CTE}, punctual AS (SELECT * FROM valid WHERE {IS_ON_TIME})
SELECT window_start, window_end, symbol, n, profit, {PROFIT_RANK} AS rank FROM {window_sums_subquery("punctual", 10, 5)}
"""

JOB_RESTART = f"""
SELECT window_start, window_end, 1 AS folder_count, count(*) AS line_count,
       arg_min(profit, rank) AS top_profit, arg_max(profit, rank) AS bottom_profit, sum(n)::BIGINT AS n
FROM ({PROFIT_JOB})
GROUP BY window_start, window_end
"""

_LAUNCHES_CTE = """
    parsed AS (
        SELECT launch_id, launch_args AS args, args[1] AS program,
               [CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END FOR a IN args[4:6]] AS m
        FROM job_launches),
    checked AS (
        SELECT *, CASE WHEN coalesce(list_count(args[1:7]), 0) < 7 THEN 'missing_args'
                       WHEN list_count(m) < 3 THEN 'bad_number'
                       WHEN program NOT IN ('sma', 'profit', 'volume') THEN 'unknown_program'
                       WHEN m[1] < 1 THEN 'bad_interval'
                       WHEN program <> 'volume' AND (least(m[2], m[3]) < 1 OR m[2] % m[1] > 0 OR m[3] % m[1] > 0)
                           THEN 'bad_interval'
                       ELSE 'ok' END AS status
        FROM parsed),
    accepted AS (
        SELECT launch_id, program,
               if(program = 'volume', m[1], m[2]) AS window_minutes,
               if(program = 'volume', m[1], m[3]) AS slide_minutes,
               list_distinct([t FOR t IN string_split(args[3], ',') IF t <> '']) AS topics
        FROM checked WHERE status = 'ok')"""

LAUNCH_CHECK = f"""
WITH {_LAUNCHES_CTE}
SELECT launch_id, status, a.program, window_minutes, slide_minutes, len(topics)::INTEGER AS topic_count,
       CASE WHEN status = 'ok' THEN (SELECT count(*) FROM tick_messages WHERE list_contains(topics, topic)) END
           AS message_count
FROM checked LEFT JOIN accepted a USING (launch_id)
"""

LAUNCH_DISPATCH = f"""
WITH {_LAUNCHES_CTE}, {DECODED_CTE},
    subscribed AS (
        SELECT *, epoch_us(arrival_time) // 60000000 AS minute
        FROM accepted JOIN valid ON list_contains(topics, topic)),
    placed AS (
        SELECT *, unnest(generate_series(minute - minute % slide_minutes + slide_minutes, minute + window_minutes,
                                         slide_minutes)) AS end_minute
        FROM subscribed),
    summed AS (
        SELECT launch_id, program, make_timestamp((end_minute - window_minutes) * 60000000) AS window_start,
               make_timestamp(end_minute * 60000000) AS window_end, symbol,
               sum(CASE program WHEN 'sma' THEN {cast_to_decimal("close_price")} WHEN 'volume' THEN {cast_to_decimal("volume")}
                                ELSE {cast_to_decimal("close_price")} - {cast_to_decimal("open_price")} END) AS amount,
               if(program = 'volume', 1, count(*)) AS divisor
        FROM placed GROUP BY 1, 2, 3, 4, 5)
SELECT launch_id, program, window_start, window_end, symbol, amount::DOUBLE / divisor AS value,
       CASE WHEN program <> 'sma'
            THEN {rank_by("CAST(amount * 1000000 AS HUGEINT) * 1000000000000 // divisor", "launch_id, window_start")}
       END AS rank
FROM summed
"""

JOB_ALL = f"""
WITH {DECODED_CTE}, sliding AS {window_sums_subquery("valid", 10, 5)}
SELECT 'sma' AS job, window_start, window_end, symbol, avg_close AS value FROM sliding
UNION ALL SELECT 'profit', window_start, window_end, symbol, profit FROM sliding
UNION ALL SELECT 'volume', window_start, window_end, symbol, volume FROM {window_sums_subquery("valid", 10, 10)}
"""

BATCH_PREVIEW = f"""
WITH {DECODED_CTE}
SELECT {floor_to("arrival_time", 5)} AS batch_start,
       row_number() OVER (PARTITION BY batch_start ORDER BY arrival_time, topic, partition_id, msg_offset)::INTEGER
           AS place,
       symbol, close_price, count(*) OVER (PARTITION BY batch_start) AS batch_ticks
FROM valid
QUALIFY place <= 10
"""

TEXT_SINK_READBACK = rf"""
WITH {TIMED_CTE}, printable AS (SELECT * FROM timed WHERE symbol IS NULL OR NOT regexp_matches(symbol, '[\r\n]'))
SELECT window_start, line_no, coalesce(symbol, 'null') AS symbol, volume
FROM (SELECT *, {VOLUME_RANK} AS line_no FROM {window_sums_subquery("printable", 10, 10)})
"""
