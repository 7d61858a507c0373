"""DuckDB SQL equivalents of the plans in `tickloom.plans.messages`."""

from tickloom.plans.shared_sql import (
    DECODED_CTE,
    decoded,
    cast_to_decimal,
    flattened_subquery,
    floor_to,
)

TICK_SCAN = f"SELECT * REPLACE (coalesce(tick_count, 1) AS tick_count) FROM {flattened_subquery('ticks')}"

TICK_SCAN_MULTI = "SELECT * FROM tick_messages WHERE topic IN ('quotes_main', 'quotes_alt', 'quotes_manual')"

TICK_JSON_DECODE = f"""
WITH {DECODED_CTE}
SELECT topic, partition_id, msg_offset, pair_label, symbol, tick_count, event_time,
       total, close_price, high_price, low_price, open_price, volume
FROM valid
"""

TICK_PAIR_DECODE = f"""
SELECT *, pair_label = coalesce(symbol, 'null') AS label_matches FROM ({TICK_JSON_DECODE}) WHERE pair_label IS NOT NULL
"""

TICK_SALVAGE = rf"""
WITH {DECODED_CTE},
    repaired AS (
        SELECT DISTINCT topic, partition_id, msg_offset,
               regexp_replace(payload, '("(count|total|close|high|low|open|volume)"\s*:\s*)"([-+.0-9eE ]+)"',
                              '\1\3', 'g') AS payload
        FROM decoded WHERE fault IS NOT NULL)
SELECT topic, partition_id, msg_offset, pair_label, symbol, tick_count, event_time,
       total, close_price, high_price, low_price, open_price, volume
FROM {decoded("repaired")}
WHERE fault IS NULL
"""

TICK_QUARANTINE = f"""
WITH {DECODED_CTE}
SELECT DISTINCT topic, partition_id, msg_offset, arrival_time, coalesce(fault, 'bad_time') AS reason, payload
FROM decoded
WHERE fault IS NOT NULL OR event_time IS NULL
"""

TICK_STRICT_HALT = f"""
WITH {DECODED_CTE},
    verdicts AS (
        SELECT *, min(msg_offset) FILTER (fault IS NOT NULL) OVER (PARTITION BY topic, partition_id) AS halt_offset
        FROM (SELECT DISTINCT topic, partition_id, msg_offset, fault FROM decoded))
SELECT topic, partition_id, halt_offset,
       count(*) FILTER (halt_offset IS NULL OR msg_offset < halt_offset) AS accepted,
       count(*) FILTER (fault IS NULL AND msg_offset > halt_offset) AS blocked,
       count(fault) AS invalid
FROM verdicts
GROUP BY ALL
"""

OFFSET_AUDIT = """
WITH offsets AS (
    SELECT topic, partition_id, msg_offset, count(*) AS deliveries,
           msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS hole
    FROM tick_messages
    GROUP BY topic, partition_id, msg_offset)
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count, sum(deliveries - 1)::BIGINT AS redelivered, count(*) FILTER (hole > 0) AS holes,
       coalesce(sum(hole), 0)::BIGINT AS missing, coalesce(max(hole), 0) AS longest_hole,
       first(msg_offset - hole ORDER BY hole DESC, msg_offset) FILTER (hole > 0) AS longest_hole_start
FROM offsets
GROUP BY topic, partition_id
"""

BATCH_LOAD = f"""
WITH loads AS (
    SELECT {floor_to("arrival_time", 5)} AS batch_start, topic, partition_id, count(*) AS n,
           coalesce(sum(strlen(payload)), 0) AS bytes
    FROM tick_messages
    GROUP BY ALL)
SELECT batch_start, (sum(n) OVER batch)::BIGINT AS deliveries, (sum(bytes) OVER batch)::BIGINT AS payload_bytes,
       count(*) OVER batch AS active_partitions, topic AS busiest_topic, partition_id AS busiest_partition,
       n / sum(n) OVER batch AS busiest_share
FROM loads
WINDOW batch AS (PARTITION BY batch_start)
QUALIFY row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, topic, partition_id) = 1
"""

TICK_INGEST = f"""
WITH {DECODED_CTE},
    landed AS (
        SELECT DISTINCT *, CASE WHEN fault IS NOT NULL THEN 'invalid' WHEN event_time IS NULL THEN 'no_time'
                                ELSE 'stored' END AS outcome
        FROM decoded)
SELECT topic, outcome, if(outcome = 'stored', event_time::DATE, NULL) AS event_date, count(*) AS message_count,
       if(outcome = 'stored', count(DISTINCT symbol), NULL) AS symbol_count,
       sum({cast_to_decimal("if(outcome = 'stored', volume, NULL)")})::DOUBLE AS volume
FROM landed
GROUP BY 1, 2, 3
"""

TICK_FILE_LOAD = rf"""
WITH newest AS (
        SELECT * FROM tick_files
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1),
    lines AS (
        SELECT file_id, regexp_replace(line, '\r$', '') AS payload
        FROM (SELECT file_id, unnest(string_split(file_text, chr(10))) AS line FROM newest)
        WHERE regexp_matches(payload, '[^ \t]')),
    checked AS (SELECT *, fault IS NULL AND event_time IS NOT NULL AS ok FROM {decoded("lines")})
SELECT file_name, file_id, count(*) FILTER (ok) AS loaded, count(*) FILTER (NOT ok) AS rejected,
       min(event_time) FILTER (ok) AS first_time, max(event_time) FILTER (ok) AS last_time,
       sum({cast_to_decimal("if(ok, volume, NULL)")})::DOUBLE AS volume
FROM newest LEFT JOIN checked USING (file_id)
GROUP BY file_name, file_id
"""
