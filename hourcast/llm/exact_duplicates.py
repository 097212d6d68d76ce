"""Exact duplicates with very frequent texts split off from the shuffle.

Every text is reduced to the SHA-256 of its normalised form. A Misra-Gries
summary of each partition names the digests that may be frequent; their exact
counts and winners are few enough to broadcast, so their rows are settled
where they lie. All other digests are too rare to burden a task and are
grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import checkpointed

# Counters of a Misra-Gries summary. More than n / COUNTERS of n rows make a digest frequent.
COUNTERS = 1024


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def merged_summary(keys: np.ndarray, counts: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Add up equal keys, then lower all counts by the largest one that has no counter.

    A key loses at most ``total / (counters + 1)`` of its count over any
    sequence of merges, and at most ``counters`` keys stay.
    """
    keys, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, counts, minlength=len(keys)).astype(np.int64)
    if len(keys) > counters:
        counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
    return keys[counts > 0], counts[counts > 0]


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Fewer than ``counters`` values of the only column, among them every one in over ``2 / counters`` of the rows.

    The column holds binary values of 32 bytes.
    """
    name = digests.columns[0]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, "S32"), np.zeros(0, np.int64)
        for batch in batches:
            new = np.array(batch.column(0).to_pylist(), "S32")
            keys, counts = merged_summary(np.append(keys, new), np.append(counts, np.ones(len(new), np.int64)), counters)
        # numpy leaves trailing zero bytes out.
        found = pa.array([key.ljust(32, b"\0") for key in keys.tolist()], pa.binary())
        yield pa.RecordBatch.from_arrays([found, pa.array(counts)], [name, "least"])

    summaries = digests.mapInArrow(summarise, f"{name} binary, least long").groupBy(name).agg(F.sum("least").alias("least"))
    # The counts add up to no more than all rows, so few values can reach this share.
    return summaries.where(F.col("least") * counters > digests.count()).select(name)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS) -> DataFrame:
    """Group documents whose texts are equal but for the case of A to Z.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the group's
    largest id), ``group_size`` (its number of rows), ``kept`` and
    ``text_sha256`` of the normalised text.

    Exactly one row of each group is kept, also where rows repeat an id or all
    ids are null (a null id is smaller than any other). Null and empty texts
    are equal. Other columns are ignored; an empty table gives an empty result.
    """
    digest = F.unhex(F.sha2(lower_ascii(F.col(text_column)).cast("binary"), 256)).alias("digest")
    rows = docs.select(F.col(id_column).alias("id"), digest)
    # Stored once, so that rows keep their numbers.
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    winner = F.max(F.struct("id", "row")).alias("winner")
    size = F.count(F.lit(1)).alias("group_size")

    candidates = F.broadcast(frequent_digests(rows.select("digest"), counters))
    frequent = checkpointed(rows.join(candidates, "digest", "left_semi").groupBy("digest").agg(winner, size))
    settled = rows.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti")
    rest = rest.withColumns({"winner": F.max(F.struct("id", "row")).over(same), "group_size": F.count(F.lit(1)).over(same)})
    return settled.unionByName(rest).select(
        F.col("id").alias(id_column),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
