"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

Each document is its set of five-word shingles. One hash orders all shingles;
the hash range is cut into bins and the smallest hash of each bin forms the
signature. An empty bin borrows from the first filled bin of its own fixed
probe order (optimal densification). Bands of the signature put similar
documents into common buckets. Inside a bucket star-shaped edges, from one hub
to every other member, are compared first, which links most near copies with
n - 1 comparisons for n documents. Buckets that still hold several components
are then searched in full: two sets that overlap enough share one of their
rarest shingles, so only pairs that do are compared, and no link is missed.
Where a template has many filled-in copies, rounds of stars among the holders
of each rare shingle merge most components before that last search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.components import connected_components
from hourcast.llm.text_arrays import TextChunk, byte_classes, lower_ascii, mixed, run_hashes, runs, seeds, text_chunks
from hourcast.session import checkpointed

SHINGLE_WORDS = 5
# A pair at similarity 0.85 shares no band of five bins with probability 4e-7.
BAND_BINS = 5
BANDS = 25
BINS = BAND_BINS * BANDS

# Up to this many pairs for each rare shingle are compared directly, without further rounds of stars.
PAIRS_PER_SHINGLE = 2
# Edges of one document that a task compares with a single copy of its set.
EDGES_PER_COPY = 1000
# 64-bit words of the bitmap that marks wanted documents; as a table it takes some 10 MB at most.
BITMAP_WORDS = 1 << 18

WORD_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def shingle_sets(chunk: TextChunk) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle, one without words none."""
    starts, ends, first = runs(chunk, byte_classes(space=WORD_SPACE))
    words = run_hashes(chunk, starts, ends, fold=lower_ascii())
    places = seeds(SHINGLE_WORDS, start=100)
    whole = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(whole, np.uint64)
    for k in range(SHINGLE_WORDS if whole else 0):
        shingles += words[k : k + whole] * places[k]
    shingles = mixed(shingles)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= SHINGLE_WORDS:
            yield np.unique(shingles[lo : hi - SHINGLE_WORDS + 1])
        else:
            # Fewer words: mixed with their number, so that no full shingle equals them.
            yield mixed((words[lo:hi] * places[: hi - lo]).sum(keepdims=True) + np.uint64(hi - lo)) if hi > lo else words[:0]


@cache
def _bin_bounds() -> np.ndarray:
    return np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)


@cache
def _probe_ranks() -> np.ndarray:
    """Row i ranks all bins in the order in which an empty bin i tries them."""
    return np.argsort(np.argsort(mixed(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(7)).reshape(BINS, BINS)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; empty bins borrow."""
    at = np.append(np.searchsorted(shingles, _bin_bounds()), len(shingles))
    filled = at[:-1] < at[1:]
    donors = np.flatnonzero(filled)
    low = np.empty(BINS, np.uint64)
    low[donors] = shingles[at[donors]]
    if len(donors) < BINS:
        empty = np.flatnonzero(~filled)
        low[empty] = low[donors[_probe_ranks()[np.ix_(empty, donors)].argmin(axis=1)]]
    return low


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = seeds(BAND_BINS, start=500)
    names = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        sizes, digests, bands = [], [], []
        for chunk in text_chunks(batch.column(1)):
            for shingles in shingle_sets(chunk):
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    low = signature(shingles).reshape(BANDS, BAND_BINS)
                    bands.append(mixed((low * places).sum(axis=1) + names).view(np.int64))
        counts = np.where(np.array(sizes, np.int64) > 0, BANDS, 0)
        keys = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), keys], ["id", "n", "digest", "bands"]
        )


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            sets = list(shingle_sets(chunk))
            arrays = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum([len(s) for s in sets])), pa.int32()), pa.array(np.concatenate(sets).view(np.int64))
            )
            digests = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, chunk.rows), pa.array(digests, pa.binary()), arrays], ["id", "digest", "shingles"]
            )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per distinct id: the id, ``n_shingles`` (the set's size),
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether it is that smallest id).

    Null and wordless texts have an empty set and link to nothing. Rows that
    repeat an id are one document; if their texts differ, the one with the
    smallest set counts. Rows with a null id are left out, other columns are
    ignored, and an empty table gives an empty result.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    schema = f"id {id_type}, n long, digest binary, bands array<long>"
    prints = checkpointed(docs.mapInArrow(_fingerprint_batches, schema))
    per_id = prints.groupBy("id").agg(F.min(F.struct("n", "digest")).alias("set")).select("id", "set.*")

    # Equal sets are one class, named by its smallest id; only classes are compared.
    classes = per_id.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    classes = checkpointed(classes)
    keys = prints.join(classes.select("id", "digest"), ["id", "digest"]).dropDuplicates(["id"])
    keys = keys.select("id", "n", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = checkpointed(keys.join(shared.drop("size"), "bucket"))

    wanted = members.select("id").distinct().join(classes.select("id", "digest"), "id")
    set_schema = f"id {id_type}, digest binary, shingles array<long>"
    sets = _marked(docs, members.select("id")).mapInArrow(_shingle_batches, set_schema)
    # A class has one set, so rows that repeat its id and set are equal and already lie together.
    sets = checkpointed(sets.join(wanted, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("id", "shingles"))

    stars = members.select(F.col("hub.id").alias("a"), F.col("id").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b"))
    stars = stars.where("a <> b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    stars = checkpointed(stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = checkpointed(connected_components(_confirmed(stars, sets, percent)))
    rarest = _rarest_shingles(members, labels, sets, percent)
    compared, before, open_pairs = stars, None, _open_pairs(rarest)
    # Each round must halve the open pairs, so rounds are few; what they leave is compared in full.
    while open_pairs > PAIRS_PER_SHINGLE * rarest.count() and (before is None or 2 * open_pairs <= before):
        stars = checkpointed(_stars_of_shingles(rarest, percent).join(compared, ["a", "b"], "left_anti"))
        compared = compared.union(stars)
        labels = checkpointed(_merged(labels, _confirmed(stars, sets, percent)))
        # A pair of different components was one before the round too, so it still shares one of these shingles.
        rarest = checkpointed(_relabelled(rarest, labels))
        before, open_pairs = open_pairs, _open_pairs(rarest)
    pairs = checkpointed(_pairs_of_shingles(rarest, percent).join(compared, ["a", "b"], "left_anti"))
    more = checkpointed(_confirmed(pairs, sets, percent))
    if more.take(1):
        labels = _merged(labels, more)

    result = per_id.join(classes.select("digest", F.col("id").alias("class")), "digest", "left")
    result = result.join(labels.withColumnRenamed("node", "class"), "class", "left")
    component = F.coalesce("component", "class", "id")
    return result.select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components after adding links; known ones enter as stars, which need few steps."""
    return connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def _relabelled(rarest: DataFrame, labels: DataFrame) -> DataFrame:
    """The same shingles under their documents' present components."""
    now = labels.select(F.col("node").alias("id"), F.col("component").alias("now"))
    return rarest.join(now, "id", "left").withColumn("component", F.coalesce("now", "component")).drop("now")


def _marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is among ``ids``, and a few others.

    Every task gets a bitmap of the wanted ids' hashes, so that long rows are sorted out where they lie.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(64 * BITMAP_WORDS))
    at = ids.select(F.floor(bit / 64).alias("word"), (bit % 64).cast("int").alias("bit"))
    words = F.broadcast(at.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    found = rows.join(words, F.floor(bit / 64) == F.col("word"))
    return found.where(F.getbit("bits", (bit % 64).cast("int")) == 1).drop("word", "bits")


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges whose full sets are similar enough."""
    sets = _marked(sets, edges.select(F.explode(F.array("a", "b")).alias("id")))
    both = edges
    for end, other in (("a", "b"), ("b", "a")):
        both = _with_sets(both, _hubs(edges, end), sets, end, other)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _hubs(edges: DataFrame, end: str) -> DataFrame:
    """Documents with many edges, a small part of all, and how many more copies of their sets these need."""
    hubs = edges.groupBy(end).agg(F.floor(F.count(F.lit(1)) / EDGES_PER_COPY).alias("more"))
    return F.broadcast(hubs.where("more > 0"))


def _with_sets(edges: DataFrame, hubs: DataFrame, sets: DataFrame, end: str, other: str) -> DataFrame:
    """Attach the set of one end of each edge.

    The edges of a hub are dealt by their other end to several tasks, each with its own copy of the hub's set.
    """
    more = F.coalesce("more", F.lit(0).cast("long"))
    dealt = edges.join(hubs, end, "left").withColumn("copy", F.pmod(F.xxhash64(other), more + 1)).drop("more")
    copies = sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")).join(hubs, end, "left")
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), more))).drop("more")
    return dealt.join(copies, [end, "copy"]).drop("copy")


def _rarest_shingles(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles that a similar document of another component must share, for each document that may have one.

    Shingles are put in one order, the rarest first. A pair that needs ``o``
    common shingles has its first one at most ``o`` places before the end of
    either set, so only the sets' first shingles are returned. Those found only
    inside one component can't be common to a wanted pair: they come first in
    the order and are left out.
    """
    names = labels.select(F.col("node").alias("id"), "component")
    named = members.select("bucket", "id", "n").join(names, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # The two members of a smaller bucket are compared already.
    split = named.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    split = split.where("size > 2 and low <> high").select("bucket")
    open_ = named.join(split, "bucket", "left_semi").select("id", "n", "component").distinct()
    shingles = checkpointed(sets.join(open_, "id").select("id", "n", "component", F.explode("shingles").alias("shingle")))

    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
    ordered = shingles.join(common.where("low <> high").select("shingle", "holders"), "shingle")
    ordered = ordered.groupBy("id", "n", "component").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("rarest"))
    ordered = ordered.select("id", "n", "component", F.size("rarest").alias("size"), F.posexplode("rarest").alias("at", "item"))
    # left: the set's shingles from this one on, itself included.
    ordered = ordered.select("id", "n", "component", F.col("item.shingle").alias("shingle"), (F.col("size") - F.col("at")).alias("left"))
    return checkpointed(ordered.where(100 * F.col("left") >= percent * F.col("n")))


def _open_pairs(rarest: DataFrame) -> int:
    """How many pairs of documents from different components share a rare shingle, counted for each shingle."""
    held = rarest.groupBy("shingle", "component").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = held.groupBy("shingle").agg((F.pow(F.sum("n"), F.lit(2)) - F.sum(F.col("n") * F.col("n"))).alias("pairs"))
    return int(pairs.agg(F.sum("pairs") / 2).first()[0] or 0)


def _stars_of_shingles(rarest: DataFrame, percent: int) -> DataFrame:
    """Edges from one holder of each rare shingle to its holders in other components."""
    # The hub has the smallest hash, so that one document is the hub of most shingles it holds.
    hub = F.min(F.struct(F.xxhash64("component", "id").alias("hash"), "id", "n", "component", "left")).alias("hub")
    edges = rarest.join(rarest.groupBy("shingle").agg(hub), "shingle").where("component <> hub.component")
    edges = edges.where((100 + percent) * F.least("left", "hub.left") >= percent * (F.col("n") + F.col("hub.n")))
    return edges.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def _pairs_of_shingles(rarest: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that may still be similar enough."""
    # a is the smaller set of a pair, so it needs more of its shingles in common.
    a = rarest.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).alias("a")
    needed = percent * (F.col("a.n") + F.col("b.n"))
    both = a.join(
        rarest.alias("b"),
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.struct("a.n", "a.id") < F.struct("b.n", "b.id"))
        & ((100 + percent) * F.least("a.left", "b.left") >= needed),
    )
    # Common shingles are met in order: the rest can only follow the last one met.
    met = both.groupBy(F.col("a.id").alias("x"), F.col("b.id").alias("y"), needed.alias("needed")).agg(
        F.count(F.lit(1)).alias("met"), F.least(F.min("a.left"), F.min("b.left")).alias("left")
    )
    met = met.where((100 + percent) * (F.col("met") + F.col("left") - 1) >= F.col("needed"))
    return met.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
