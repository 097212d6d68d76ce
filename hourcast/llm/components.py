"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter. Returns ``node`` and ``component``.

    Each step points every neighbour of a node at the smallest node among them
    (alternately the larger neighbours and the smaller ones), which turns
    chains into stars in logarithmically many steps. Only a minimum per node
    is aggregated, so a node with very many links is never gathered in a task.
    """
    flat = checkpointed(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    seen = None
    while True:
        both = flat.union(flat.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        flat = checkpointed(smaller.where("a > b").distinct())
        state = flat.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = flat.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return flat.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
