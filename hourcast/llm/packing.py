"""Packing token pieces into fixed-length sequences by best-two-fit.

Pieces of equal length are interchangeable, so the packing is decided on the
number of pieces of each length alone: at most ``capacity`` numbers, whatever
the input. A bin is filled greedily with the longest pieces that fit; then its
shortest piece gives way to the two unpacked pieces that fill the widened gap
best, if they fill it better. A bin layout is repeated as long as its pieces
last. The pieces then take the places laid out for their length in turn.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.byte_pairs import _encoder
from hourcast.session import checkpointed

# Pieces that are numbered together within one length.
_RANKED_TOGETHER = 20_000


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Bin layouts (piece lengths, longest first) and how many bins use each."""
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    layouts = []
    while lengths:
        layout: list[int] = []
        gap, used = capacity, Counter()
        at = bisect_right(lengths, gap) - 1
        while at >= 0:
            length = lengths[at]
            take = min(gap // length, left[length])
            layout += [length] * take
            used[length] += take
            gap -= length * take
            at = min(at - 1, bisect_right(lengths, gap) - 1)
        if gap:
            used[layout[-1]] -= 1
            pair = _best_pair(lengths, left, used, layout[-1], gap + layout[-1])
            layout = sorted(layout[:-1] + pair, reverse=True)
            used = Counter(layout)
        times = min(left[length] // n for length, n in used.items() if n)
        layouts.append((layout, times))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)
    return layouts


def _best_pair(lengths: list[int], left: dict[int, int], used: Counter, single: int, gap: int) -> list[int]:
    """Two unpacked lengths whose sum is the largest that fits ``gap`` and exceeds ``single``, else ``[single]``."""
    best, found = single, [single]
    low, high = 0, bisect_right(lengths, gap) - 1
    while low <= high and best < gap:
        a, b = lengths[low], lengths[high]
        if a + b > gap or left[b] <= used[b]:
            high -= 1
        elif left[a] <= used[a] or (a == b and left[a] < used[a] + 2):
            low += 1
        else:
            if a + b > best:
                best, found = a + b, [b, a]
            low += 1
    return found


def token_pieces(docs: DataFrame, tokens: list[bytes], end_token: int, capacity: int, id_column: str, text_column: str) -> DataFrame:
    """Each document's tokens and end token, cut into pieces of at most ``capacity``.

    Only the first piece may be shorter than ``capacity``. Columns: the id,
    ``piece``, ``start`` (the document's tokens before it), ``length`` and
    ``checksum``, the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """
    tokens = tuple(tokens)
    end = np.array([end_token], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = [], []
            for row, ids in enumerate(_encoder(tokens).encode(batch.column(1))):
                ids = np.append(ids, end)
                bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
                    rows.append(row)
                    places.append((k, lo, hi - lo, zlib.crc32(ids[lo:hi])))
            columns = np.array(places, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                [id_column, "piece", "start", "length", "checksum"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(cut, f"`{id_column}` {kind}, piece int, start long, length long, checksum long")


def pack_documents(
    docs: DataFrame, tokens: list[bytes], end_token: int, capacity: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns the rows of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the piece's place in its sequence. A null or empty text is its
    end token alone; repeated rows are packed each for itself; an empty table
    needs no sequence. Columns other than the id and the text are ignored.
    """
    pieces = checkpointed(token_pieces(docs, tokens, end_token, capacity, id_column, text_column))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    # For each length: from which rank on pieces go to which bins, and their offset there.
    steps: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    placed: Counter = Counter()
    bins = 0
    for layout, times in best_two_fit(counts, capacity):
        offset = 0
        for length in layout:
            steps[length].append((placed[length], bins, offset))
            placed[length] += times
            offset += length
        bins += times
    ordered = np.array([(length, *step) for length in sorted(steps) for step in steps[length]], np.int64).reshape(-1, 4)
    # One ascending key for length and rank; ranks stay below 2^48.
    keys = ordered[:, 0] << 48 | ordered[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        step = ordered[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(step[:, 2] + rank - step[:, 1]), pa.array(step[:, 3])], ["sequence_id", "offset"])

    groups = max(1, sum(counts.values()) // _RANKED_TOGETHER)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(id_column, "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(id_column, "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_group"])
    placed_at = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("_before") + F.col("_rank"))
    return ranked.withColumn("_place", placed_at).select(id_column, "piece", "start", "length", "checksum", "_place.sequence_id", "_place.offset")
