"""Joins that handle data skew by broadcasting or key salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, desc, expr, xxhash64

from tickloom.session import checkpoint

# Maximum estimated size of a broadcast table, in bytes.
BROADCAST_SETTING = "spark.tickloom.broadcastBytes"
_BROADCAST_BYTES = 64 * 1024**2

# Target maximum rows per salt bucket of a join key, used when the lookup table is too large to broadcast.
ROWS_PER_SALT_SETTING = "spark.tickloom.rowsPerShare"
_ROWS_PER_SALT = 1_000_000

# Maximum number of hot keys to salt. Any other key has under 1/100,000 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 100_000

# Estimated size of a row in a broadcast hash table, excluding string data.
_BYTES_PER_ROW = 64
_BYTES_PER_FIELD = 16


def can_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame with a flat schema to check whether it fits the broadcast threshold."""
    string_lengths = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = " + ".join(
        [f"{_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)}L", *string_lengths]
    )
    size = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return size <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table that has few rows per key, using null-safe equality.

    A small lookup table is broadcast. Otherwise, each hot key is salted with a hash of the `spread_by`
    column, and the lookup rows for that key are replicated for every salt value. Both sides may be read
    twice, so materialize expensive inputs first.
    """
    if can_broadcast(lookup_df):
        return _null_safe_join(df, broadcast(lookup_df), keys, how)
    key_hash = xxhash64(*keys).alias("key_hash")
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(_ROWS_PER_SALT))
    )
    salt_counts = df.groupBy(key_hash).agg(
        ceil(count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = checkpoint(
        salt_counts.filter("salts > 1").orderBy(desc("salts")).limit(_MAX_HOT_KEYS)
    )

    def with_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = (
            side.select("*", key_hash)
            .join(broadcast(hot_keys), "key_hash", "left")
            .fillna(1, ["salts"])
        )
        return with_salt_counts.selectExpr(*side.columns, f"{salt_sql} AS salt")

    salted_df = with_salt(df, f"pmod(xxhash64({spread_by}), salts)")
    replicated_df = with_salt(lookup_df, "explode(sequence(0L, salts - 1))")
    return _null_safe_join(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")


def _null_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup_keys = {key: f"table_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(
            f"{key} <=> {lookup_key}" for key, lookup_key in lookup_keys.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(lookup_keys), join_condition, how).drop(
        *lookup_keys.values()
    )
