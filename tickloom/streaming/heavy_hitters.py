"""Heavy-hitter detection by traded volume, using a weighted Misra-Gries summary.

Each batch's volumes are added to the counters. The top k are retained, each decremented by the weight of
the largest evicted counter. A symbol's true volume lies between its counter and its counter plus ``slack``,
the sum of all decrements, which never exceeds 1/k of the market volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, get, inline, struct, zeroifnull

from tickloom.session import cached
from tickloom.sinks.batches import BatchStateStore
from tickloom.sources.streams import StreamSource
from tickloom.streaming.state import foreach_batch_writer

_SUMMARY_SCHEMA = "market_volume DOUBLE, slack DOUBLE, counters ARRAY<STRUCT<weight DOUBLE, symbol STRING>>"


def _sum_weights_by_symbol(weights_df: DataFrame) -> DataFrame:
    return weights_df.groupBy("symbol").agg(F.sum("weight").alias("weight"))


def _added(
    summary_df: DataFrame, weights_df: DataFrame, max_counters: int
) -> DataFrame:
    """Merge a batch's volumes into the summary, keeping the top `max_counters` + 1 counters in descending order."""
    merged_df = _sum_weights_by_symbol(
        weights_df.unionByName(summary_df.select(inline("counters")))
    )
    top_df = merged_df.orderBy(desc("weight"), "symbol").limit(max_counters + 1)
    return (
        top_df.select(struct("weight", "symbol").alias("counter"))
        .unionByName(
            weights_df.selectExpr("weight AS market_volume"), allowMissingColumns=True
        )
        .unionByName(summary_df.drop("counters"), allowMissingColumns=True)
        .selectExpr(
            "sum(market_volume) AS market_volume",
            "coalesce(sum(slack), 0) AS slack",
            "sort_array(collect_list(counter), false) AS counters",
        )
    )


def _prune_summary(summary_df: DataFrame, max_counters: int) -> DataFrame:
    """Decrement all counters by the weight of the excess counter, and evict those that reach zero."""
    return summary_df.withColumn(
        "cut", zeroifnull(get("counters", max_counters)["weight"])
    ).selectExpr(
        "market_volume",
        "slack + cut AS slack",
        "transform(filter(counters, c -> c.weight > cut), c -> struct(c.weight - cut, c.symbol)) AS counters",
    )


def find_heavy_hitters(
    source: StreamSource, folder: str, min_share: float = 0.01, max_counters: int = 1000
) -> DataFrame:
    """Return all symbols with at least `min_share` of traded volume. False positives are within 1/`max_counters` of it."""
    summary_store = BatchStateStore(
        source.rows.sparkSession, f"{folder}/summary", _SUMMARY_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_sum_weights_by_symbol(batch_df)) as weights_df:
            merged_df = _added(
                summary_store.read(before=batch_id), weights_df, max_counters
            )
            summary_store.write(_prune_summary(merged_df, max_counters), batch_id)

    volumes_df = source.rows.selectExpr(
        "abs(price_data.volume) AS weight", "symbol"
    ).dropna()
    source.run(foreach_batch_writer(volumes_df, process_batch, folder))
    counters_df = summary_store.read().select("*", inline("counters"))
    estimates_df = counters_df.selectExpr(
        "symbol", "weight + slack AS volume_estimate", "market_volume"
    )
    # The tolerance prevents rounding error from dropping a symbol that is exactly at the threshold.
    return estimates_df.filter(
        col("volume_estimate") >= min_share * (1 - 1e-9) * col("market_volume")
    )
