"""Select the top-ranked symbols in each user's watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.operators.joins import can_broadcast, join_lookup
from tickloom.operators.measures import PROFIT, VOLUME
from tickloom.operators.ranking import ranked
from tickloom.operators.windows import WINDOW_BOUNDS
from tickloom.session import checkpoint

# A popular symbol's watchlists are salted into buckets of about this size to spread the join across tasks.
_WATCHLISTS_PER_SALT_BUCKET = 100


def join_watchlists(
    df: DataFrame, watchlists: DataFrame, *partition_cols: str
) -> DataFrame:
    """Join each row to every watchlist that contains its symbol, adding ``watchlist_id``.

    If the watchlists can be broadcast, `df` is repartitioned by `partition_cols`, so that grouping the large
    join output by those columns needs no shuffle. Otherwise each symbol is salted in proportion to its popularity.
    In both cases the partition count is fixed, since the join's inputs are far smaller than its output.
    """
    members = watchlists.select(
        "watchlist_id",
        explode(array_distinct(array_compact("symbols"))).alias("symbol"),
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if can_broadcast(members):
        return df.repartition(num_partitions, *partition_cols).join(
            broadcast(members), "symbol"
        )
    salt_counts = members.groupBy("symbol").agg(
        ceil(count("*") / _WATCHLISTS_PER_SALT_BUCKET).alias("shares")
    )
    salted_members = join_lookup(
        members, salt_counts, ["symbol"], spread_by="watchlist_id"
    )
    salted_members = salted_members.withColumn(
        "share", pmod(xxhash64("watchlist_id"), "shares")
    )
    replicated_rows = df.join(salt_counts, "symbol").withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    join_keys = ["symbol", "share"]
    return (
        replicated_rows.repartition(num_partitions, *join_keys)
        .join(salted_members.repartition(num_partitions, *join_keys), join_keys)
        .drop("share", "shares")
    )


def watchlist_picks(sums: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each watchlist's most profitable and most traded symbol per window, from window sums.

    Symbols are ranked once per window, so each watchlist only needs the minimum of its integer ranks.
    The symbols for those ranks are joined back after the aggregation.
    """
    rankings = ranked(ranked(sums, PROFIT, "profit_rank"), VOLUME, "volume_rank")
    rank_cols = ("profit_rank", "volume_rank")
    rankings = checkpoint(
        rankings.select(
            *WINDOW_BOUNDS, "symbol", PROFIT.value(), VOLUME.value(), *rank_cols
        )
    )
    best_ranks = (
        join_watchlists(
            rankings.select("window_start", "symbol", *rank_cols),
            watchlists,
            "window_start",
        )
        .groupBy("watchlist_id", "window_start")
        .agg(
            count("*").cast("int").alias("quoted"),
            *(F.min(rank_col).alias(rank_col) for rank_col in rank_cols),
        )
    )
    profit_lookup = rankings.selectExpr(
        *WINDOW_BOUNDS, "profit_rank", "symbol AS profit_symbol", "profit"
    )
    volume_lookup = rankings.selectExpr(
        "window_start", "volume_rank", "symbol AS volume_symbol", "volume"
    )
    return (
        best_ranks.join(profit_lookup, ["profit_rank", "window_start"], "left")
        .join(volume_lookup, ["volume_rank", "window_start"], "left")
        .select(
            "watchlist_id",
            *WINDOW_BOUNDS,
            "quoted",
            "profit_symbol",
            "profit",
            "volume_symbol",
            "volume",
        )
    )
