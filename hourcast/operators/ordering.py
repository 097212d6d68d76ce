"""Positions and running totals in a total order, computed without a single-partition window.

A ``row_number()`` over a window with no partition moves every row into one
task. Here rows are range-partitioned on the sort key instead, sorted inside
each partition and numbered there; a small table of per-partition counts
turns the local numbers into global ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import checkpointed

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's 1-based position within its ``by`` group under ``order``.

    Rows that tie on every ordering column get distinct positions in an
    arbitrary order. The numbered rows are checkpointed so that the counts
    and the rows come from one evaluation of the range partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row"), _PARTITION_SHIFT))
    )
    numbered = checkpointed(numbered)
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part", *by)
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    joined = numbered.join(offsets, ["_part", *by])
    return joined.withColumn(
        name, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    ).drop("_row", "_part", "_first", "_before")


def running_totals(
    df: DataFrame, position: str, sums: Mapping[str, Column], by: Sequence[str] = (), block_rows: int = 100_000
) -> DataFrame:
    """Add running sums along the whole-numbered column ``position`` within each ``by`` group.

    Each row's sum includes its own value. Positions must not repeat in a
    group. Rows are summed in blocks of ``block_rows`` positions, so a group
    of any size is spread over many tasks; only the blocks' sums are ordered
    as a whole.
    """
    own = {f"_{name}": value for name, value in sums.items()}
    rows = df.withColumns({**own, "_block": F.floor(F.col(position) / block_rows)})
    inside = Window.partitionBy(*by, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*by, "_block").agg(*(F.sum(name).alias(name) for name in own))
    blocks = blocks.select(*by, "_block", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in own))
    added = rows.withColumns({name: F.sum(f"_{name}").over(inside) for name in sums}).join(blocks, [*by, "_block"])
    added = added.withColumns({name: F.col(name) + F.col(f"_{name}_before") for name in sums})
    return added.drop("_block", *own, *(f"{name}_before" for name in own))
