"""A uniform shuffle of stored rows into shards of exact sizes.

A communication matrix says how many rows each input partition sends to each
shard. Its rows are drawn from the multivariate hypergeometric distribution,
which is what a uniform shuffle of all rows would give. Each partition then
permutes its rows locally to decide which of them go where, and each shard
permutes what it receives. Only the matrix passes through the caller.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text_arrays import mixed

# monotonically_increasing_id() holds the partition above this bit and the row's number below it.
_PARTITION_SHIFT = 33
# Rows of one shard that one task receives and sorts.
BLOCK_ROWS = 20_000


def hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items drawn without replacement are good, for populations of any size."""
    total = good + bad
    if total < 10**9:
        return int(draw.hypergeometric(good, bad, sample)) if total and sample else 0
    if 2 * sample > total:
        return good - hypergeometric(draw, good, bad, total - sample)
    if 2 * good > total:
        return sample - hypergeometric(draw, bad, good, sample)
    # Rejection from a table mountain over the distribution's peak (ratio of uniforms).
    mean = sample * good / total
    width = 1.7155277699214135 * math.sqrt((total - sample) * sample * good * bad / total**2 / (total - 1) + 0.5) + 0.8989161620588988

    def log_share(k: int) -> float:
        return -sum(math.lgamma(n + 1) for n in (k, good - k, sample - k, bad - sample + k))

    peak = log_share((sample + 1) * (good + 1) // (total + 2))
    while True:
        u, v = 1 - draw.random(), draw.random()
        k = math.floor(mean + 0.5 + width * (v - 0.5) / u)
        if max(0, sample - bad) <= k <= min(good, sample) and 2 * math.log(u) <= log_share(k) - peak:
            return k


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard totals differ by one at most."""
    draw = np.random.default_rng(seed)
    rows = sum(partition_rows)
    room = [rows // shards + (k < rows % shards) for k in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for p, open_ in enumerate(partition_rows):
        later = sum(room)
        for k in range(shards):
            later -= room[k]
            matrix[p, k] = hypergeometric(draw, room[k], later, open_)
            open_ -= int(matrix[p, k])
            room[k] -= int(matrix[p, k])
    return matrix


def permuted(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each place's image under a keyed random permutation of ``range(size)``.

    A four-round Feistel network permutes the next power of four; images
    outside the range are permuted again until they fall inside.
    """
    half = np.maximum(1, (np.frexp(np.maximum(size - 1, 1).astype(float))[1] + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    image, open_ = place.astype(np.uint64), np.arange(len(place))
    while len(open_):
        h, m, k = half[open_], mask[open_], key[open_]
        left, right = image[open_] >> h, image[open_] & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right * np.uint64(5) + k + np.uint64(turn)) & m)
        image[open_] = left << h | right
        open_ = open_[image[open_] >= size[open_].astype(np.uint64)]
    return image.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Send every row to a random shard and place, with shard sizes at most one apart.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to the
    rows, which leave grouped and sorted by them, ready to be written. Input
    columns of these names are replaced. Nulls, ties and repeated rows count
    as rows of their own; an empty table stays empty.

    ``rows`` must be read from stored files, whose partitions and row order a
    repeated task finds again; store other results first. A partition that
    has grown between counting and sending raises an error.
    """
    rows = rows.drop("shard", "slot")
    sizes = {r["part"]: r["count"] for r in rows.groupBy(F.spark_partition_id().alias("part")).count().collect()}
    parts = sorted(sizes)
    matrix = communication_matrix([sizes[p] for p in parts], shards, seed)
    totals = matrix.sum(axis=0)
    before = np.cumsum(matrix, axis=0) - matrix
    shard_keys = mixed(np.arange(shards, dtype=np.uint64) + np.uint64(seed * 1009 + 1))

    def destinations(part: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row of a partition: its shard and its place among all rows sent there."""
        at = parts.index(part)
        shard = np.repeat(np.arange(shards), matrix[at])
        place = np.concatenate([before[at, k] + np.arange(n) for k, n in enumerate(matrix[at])])
        order = np.random.default_rng([seed, part]).permutation(len(shard))
        return shard[order], place[order]

    def send(row_ids: pa.Array) -> pa.Array:
        ids = row_ids.to_numpy()
        shard, slot = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for part in np.unique(ids >> _PARTITION_SHIFT):
            here = ids >> _PARTITION_SHIFT == part
            to, place = destinations(int(part))
            number = ids[here] & ((1 << _PARTITION_SHIFT) - 1)
            shard[here] = to[number]
            slot[here] = permuted(place[number], totals[to[number]], shard_keys[to[number]])
        return pa.StructArray.from_arrays([pa.array(shard.astype(np.int32)), pa.array(slot)], ["shard", "slot"])

    sent = rows.withColumn("_row", F.monotonically_increasing_id())
    sent = sent.withColumn("_to", F.arrow_udf(send, "shard int, slot long")("_row"))
    sent = sent.withColumns({"shard": F.col("_to.shard"), "slot": F.col("_to.slot")}).drop("_row", "_to")
    # Blocks are partitions of their own; hashing so few of them would leave some tasks with several.
    blocks = max(1, -(-int(totals.max(initial=0)) // BLOCK_ROWS))
    block = (F.col("shard") * blocks + F.floor(F.col("slot") / BLOCK_ROWS)).cast("int")
    return sent.repartitionById(shards * blocks, block).sortWithinPartitions("shard", "slot")
