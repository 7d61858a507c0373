"""DuckDB SQL equivalents of the plans in `tickloom.plans.models` that have a closed-form solution."""

from tickloom.plans.shared_sql import RETURNS_CTE

MARKET_BETA = f"""
WITH {RETURNS_CTE}, paired AS (SELECT *, avg(log_return) OVER (PARTITION BY minute_start) AS market FROM returns)
SELECT symbol, count(*) AS n,
       CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(log_return) < max(log_return) THEN corr(log_return, market) END
           AS correlation
FROM paired
GROUP BY symbol
HAVING n >= 30
"""

_CORRELATED_PAIRS_CTE = f"""{RETURNS_CTE},
    links AS (
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
               corr(a.log_return, b.log_return) AS correlation
        FROM returns a JOIN returns b ON a.minute_start = b.minute_start AND a.symbol < b.symbol
        GROUP BY 1, 2
        HAVING n >= 30 AND correlation >= 0.7
           AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return))"""

RETURN_CORRELATION = f"WITH {_CORRELATED_PAIRS_CTE} SELECT * FROM links"

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_CORRELATED_PAIRS_CTE},
    edges AS (SELECT symbol_a AS a, symbol_b AS b FROM links UNION ALL SELECT symbol_b, symbol_a FROM links),
    reached AS (
        SELECT DISTINCT symbol, symbol AS member FROM closes
        UNION SELECT symbol, b FROM reached JOIN edges ON a = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE a = symbol) AS links
FROM reached
GROUP BY symbol
"""
