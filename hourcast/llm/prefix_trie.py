"""A z-fast trie of conversations: which openings they share, and what sharing saves.

A conversation is a string of turns, and every opening has a key: a digest of
running sums, so long conversations are never gathered in a task. The trie
keeps only nodes where conversations branch or end. Each node is found by its
handle, the opening whose length is the number divisible by the highest power
of two on the node's edge. A conversation finds the node where it leaves the
trie by fat binary search: one lookup for each power of two, largest first.

Conversations enter in batches. A batch is first located in the trie, and only
the turns that leave it are compared with one another. At the end every edge
is expanded into the openings it stands for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourcast.operators.ordering import running_totals
from hourcast.session import checkpointed

# Of 64 parts of all conversations, how many are inserted up to the end of each batch.
BATCH_ENDS = (8, 64)
# A turn's digest is summed in numbers of so many hexadecimal digits: eight million turns fit a long.
_LANE_DIGITS = 10
_LANES = ("lane_1", "lane_2", "lane_3")


class ConversationTrie(NamedTuple):
    """``nodes``: one row per distinct opening. ``ends``: each conversation's id and its last ``node``."""

    nodes: DataFrame
    ends: DataFrame


def _openings(turns: DataFrame, id_column: str, position: str, role: str, text: str) -> DataFrame:
    """One row per conversation and depth, from 0: its ``key``, the key ``before`` it, and its texts' bytes up to there."""
    words = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    digest = F.sha2(F.concat(*(F.sha2(w, 256) for w in words), F.col(position).cast("string")).cast("binary"), 256)
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv"), F.col(position).cast("long").alias("depth"), digest.alias("digest"), F.octet_length(words[1]).cast("long").alias("size")
    )
    lanes = [F.conv(F.substring("digest", 1 + k * _LANE_DIGITS, _LANE_DIGITS), 16, 10).cast("long").alias(n) for k, n in enumerate(_LANES)]
    zero = F.lit(0).cast("long")
    roots = rows.select("conv").distinct().select("conv", zero.alias("depth"), *(zero.alias(n) for n in _LANES), zero.alias("size"))
    rows = rows.where("depth > 0").select("conv", "depth", *lanes, "size").union(roots)
    rows = running_totals(rows, "depth", {f"{n}_sum": F.col(n) for n in _LANES} | {"bytes": F.col("size")}, by=["conv"])

    def key(*sums: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws("-", *sums)))

    before = F.when(F.col("depth") > 0, key(*(F.col(f"{n}_sum") - F.col(n) for n in _LANES)))
    return rows.select("conv", "depth", key(*(F.col(f"{n}_sum") for n in _LANES)).alias("key"), before.alias("before"), "size", "bytes")


def _with_handles(edges: DataFrame, openings: DataFrame) -> DataFrame:
    """Add each edge's handle, the keys of its handle and of its first opening, and its parent's key.

    ``edges`` hold ``key``, ``low`` and ``depth`` of the openings where an edge
    begins (not included) and ends, and ``member``, a conversation that runs
    along it.
    """
    # The highest bit in which both ends differ is the largest power of two with a multiple on the edge.
    power = F.length(F.bin(F.col("low").bitwiseXOR(F.col("depth")))) - 1
    handle = F.when(F.col("low") < 0, 0).otherwise(F.expr("shiftleft(shiftright(depth, power), power)")).cast("long")
    edges = edges.withColumn("power", power).withColumn("handle", handle).drop("power")
    at = openings.select(F.col("conv").alias("member"), F.col("depth").alias("handle"), F.col("key").alias("handle_key"))
    first = openings.select(F.col("conv").alias("member"), (F.col("depth") - 1).alias("low"), F.col("key").alias("first_key"), F.col("before").alias("parent"))
    return edges.join(at, ["member", "handle"]).join(first, ["member", "low"])


def _located(batch: DataFrame, trie: DataFrame, openings: DataFrame, powers: int) -> DataFrame:
    """How far each conversation follows the trie: ``conv``, ``length``, ``shared`` turns and a ``member`` it shares them with."""
    handles = trie.select("handle_key", F.col("depth").alias("node_depth"), F.col("member").alias("node_member"), F.col("handle").alias("node_handle"))
    zero, nobody = F.lit(0).cast("long"), F.lit(None).cast(trie.schema["member"].dataType)
    found = batch.select("conv", "length", zero.alias("low"), F.col("length").alias("high"), nobody.alias("member"), zero.alias("matched"))
    for power in reversed(range(powers)):
        # Each opening is looked up at the one power that divides its depth last.
        asked = openings.where((F.col("depth") > 0) & (F.col("depth") % (2 << power) == 1 << power))
        asked = asked.select("conv", F.col("depth").alias("probe"), F.col("key").alias("handle_key"))
        probe = F.col("high") - F.col("high") % (1 << power)
        found = found.withColumn("probe", F.when(probe > F.col("low"), probe)).join(asked, ["conv", "probe"], "left").join(handles, "handle_key", "left")
        hit = F.col("node_depth").isNotNull()
        found = found.select(
            "conv",
            "length",
            F.when(hit, F.col("node_depth")).otherwise(F.col("low")).alias("low"),
            F.when(~hit & F.col("probe").isNotNull(), F.col("probe") - 1).otherwise(F.col("high")).alias("high"),
            F.when(hit, F.col("node_member")).otherwise(F.col("member")).alias("member"),
            F.when(hit, F.col("node_handle")).otherwise(F.col("matched")).alias("matched"),
        )
    # Past the node's end the conversation may follow one more edge, but not up to its handle.
    after = openings.select("conv", (F.col("depth") - 1).alias("low"), F.col("key").alias("first_key"))
    edges = trie.select("first_key", F.col("depth").alias("edge_end"), F.col("member").alias("edge_member"))
    found = found.join(after, ["conv", "low"], "left").join(edges, "first_key", "left").select(
        "conv",
        "length",
        F.coalesce("edge_member", "member").alias("member"),
        F.when(F.col("edge_end").isNotNull(), F.col("low") + 1).otherwise(F.col("matched")).alias("matched"),
        F.coalesce("edge_end", "low").alias("end"),
    )
    found = checkpointed(found)
    own = openings.select("conv", "depth", "key")
    rest = found.join(own, "conv").where("depth > matched and depth <= end").select("conv", "member", "depth", "key")
    same = rest.join(own.withColumnRenamed("conv", "member"), ["member", "depth", "key"]).groupBy("conv").agg(F.count(F.lit(1)).alias("further"))
    shared = F.col("matched") + F.coalesce("further", F.lit(0))
    return found.join(same, "conv", "left").select("conv", "length", "member", shared.alias("shared"))


def _inserted(batch: DataFrame, trie: DataFrame, openings: DataFrame) -> DataFrame:
    """The trie with a batch of located conversations: edges are split where they leave, and new ones begin there."""
    keys = openings.select("conv", "depth", "key")
    exits = batch.join(keys, (keys["conv"] == batch["conv"]) & (keys["depth"] == batch["shared"])).select("key", "depth", batch["member"])
    exits = exits.groupBy("key", "depth").agg(F.min("member").alias("member")).join(trie.select("key"), "key", "left_anti")
    # The edge that holds an exit is the one on whose member's way it lies.
    within = trie.select(F.col("key").alias("edge"), "low", F.col("depth").alias("end"), "member")
    split = exits.join(within, "member").where("low < depth and depth < end").select("edge", "key", "depth", "low", "member")
    split = checkpointed(split)
    touched = trie.join(split.select(F.col("edge").alias("key")).distinct(), "key", "left_semi")
    pieces = split.union(touched.select(F.col("key").alias("edge"), "key", "depth", "low", "member"))
    above = Window.partitionBy("edge").orderBy("depth")
    pieces = pieces.select("key", "depth", F.coalesce(F.lag("depth").over(above), "low").alias("low"), "member")

    new = openings.join(batch.select("conv", "length", "shared"), "conv").where("depth > shared")
    new = new.groupBy("key", "before", "depth").agg(F.min("conv").alias("member"), F.max(F.col("length") == F.col("depth")).alias("is_end"))
    new = checkpointed(new)
    children = new.groupBy(F.col("before").alias("key")).agg(F.count(F.lit(1)).alias("children"))
    stops = (F.col("is_end") | (F.coalesce("children", F.lit(0)) != 1)).cast("long")
    new = new.join(children, "key", "left").select("key", "depth", "member", stops.alias("stops"))
    # All openings of an edge have the same smallest conversation; its stops part them into edges.
    new = running_totals(new, "depth", {"edge": F.col("stops")}, by=["member"]).withColumn("edge", F.col("edge") - F.col("stops"))
    new = new.groupBy("member", "edge").agg(F.max_by("key", "depth").alias("key"), F.max("depth").alias("depth"), (F.min("depth") - 1).alias("low"))
    added = pieces.unionByName(new.select("key", "depth", "low", "member"))
    unchanged = trie.join(touched.select("key"), "key", "left_anti")
    return checkpointed(unchanged.unionByName(_with_handles(added, openings)))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Replace each node's figures by those of its whole subtree.

    Each step adds the sums of the descendants twice as far away as before.
    """
    sums = ("convs", "leaves", "end_bytes", "edge_bytes")
    nodes = checkpointed(nodes.withColumn("above", F.col("parent")))
    while nodes.where("above is not null").take(1):
        below = nodes.where("above is not null").groupBy(F.col("above").alias("key"))
        below = below.agg(*(F.sum(c).alias(f"more_{c}") for c in sums), F.min("first_conv").alias("more_first"))
        next_up = nodes.select(F.col("key").alias("above"), F.col("above").alias("next"))
        nodes = nodes.join(below, "key", "left").join(next_up, "above", "left")
        nodes = nodes.withColumns({c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in sums} | {"first_conv": F.least("first_conv", "more_first"), "above": F.col("next")})
        nodes = checkpointed(nodes.drop("next", "more_first", *(f"more_{c}" for c in sums)))
    return nodes.drop("above")


def conversation_trie(turns: DataFrame, id_column: str = "conv_id", position: str = "position", role: str = "role", text: str = "text") -> ConversationTrie:
    """Build the trie of all conversations' openings.

    ``position`` numbers each conversation's turns from 1 without gaps; a row
    with position 0 only says that the conversation exists. Turns are equal if
    role and text are; null counts as empty. Rows without an id are ignored,
    and so are other columns. An empty table gives an empty trie.

    ``nodes`` has one row per distinct opening, the empty one included:
    ``node`` and ``parent`` (binary names; the root's parent is null),
    ``conv_id`` and ``parent_conv_id`` (the smallest conversation that begins
    so), ``depth`` in turns, ``n_convs``, ``n_children``, ``n_leaves`` (in its
    subtree) and ``saved`` (the text bytes of its subtree that needn't be
    stored or computed again, since conversations share them).
    """
    openings = checkpointed(_openings(turns, id_column, position, role, text))
    ends = checkpointed(openings.groupBy("conv").agg(F.max_by(F.struct("key", "depth", "bytes"), "depth").alias("end")).select("conv", "end.*"))
    strings = checkpointed(ends.groupBy("key").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("convs"), F.first("depth").alias("length"), F.first("bytes").alias("bytes")))
    longest = strings.agg(F.max("length")).first()[0] or 0

    root = openings.where("depth = 0").groupBy("key").agg(F.min("conv").alias("member"))
    zero = F.lit(0).cast("long")
    trie = checkpointed(root.select(
        "member", F.lit(-1).cast("long").alias("low"), zero.alias("handle"), "key", zero.alias("depth"),
        F.col("key").alias("handle_key"), F.col("key").alias("first_key"), F.lit(None).cast("binary").alias("parent"),
    ))
    part, begin = F.pmod(F.xxhash64("conv"), F.lit(64)), 0
    for end in BATCH_ENDS:
        batch = strings.where((part >= begin) & (part < end)).select("conv", "length")
        trie = _inserted(checkpointed(_located(batch, trie, openings, int(longest).bit_length())), trie, openings)
        begin = end

    last = openings.select(F.col("conv").alias("member"), "depth", F.col("bytes").alias("bytes_to_end"))
    first = openings.select(F.col("conv").alias("member"), F.col("depth").alias("low"), F.col("bytes").alias("bytes_before"))
    nodes = trie.select("key", "parent", "member", "low", "depth").join(last, ["member", "depth"]).join(first, ["member", "low"], "left")
    children = trie.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("children"))
    nodes = nodes.join(strings.select("key", "convs", "bytes", F.col("conv").alias("first_conv")), "key", "left").join(children, "key", "left")
    nodes = nodes.select(
        "key", "parent", "member", "low", "depth", "bytes_to_end", "first_conv",
        F.coalesce("children", zero).alias("children"),
        F.coalesce("convs", zero).alias("convs"),
        F.col("children").isNull().cast("long").alias("leaves"),
        F.coalesce(F.col("convs") * F.col("bytes"), zero).alias("end_bytes"),
        (F.col("bytes_to_end") - F.coalesce("bytes_before", zero)).alias("own_bytes"),
    ).withColumn("edge_bytes", F.col("own_bytes"))
    nodes = _subtree_sums(nodes)

    # Expand each edge into its openings; all of them have the conversations of its last one.
    parents = nodes.select(F.col("key").alias("parent"), F.col("first_conv").alias("parent_first"))
    edges = nodes.join(parents, "parent", "left").withColumnRenamed("depth", "end")
    edges = edges.withColumn("depth", F.explode(F.sequence(F.col("low") + 1, F.col("end"))))
    way = openings.select(F.col("conv").alias("member"), "depth", F.col("key").alias("node"), "before", (F.col("bytes") - F.col("size")).alias("bytes_above"))
    edges = edges.join(way, ["member", "depth"])
    distinct_bytes = F.col("edge_bytes") - F.col("own_bytes") + F.col("bytes_to_end") - F.col("bytes_above")
    nodes = edges.select(
        "node",
        F.col("before").alias("parent"),
        F.col("first_conv").alias("conv_id"),
        F.when(F.col("depth") == F.col("low") + 1, F.col("parent_first")).otherwise(F.col("first_conv")).alias("parent_conv_id"),
        "depth",
        F.col("convs").alias("n_convs"),
        F.when(F.col("depth") == F.col("end"), F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        # All texts from here on, less what is stored once.
        (F.col("end_bytes") - F.col("convs") * F.col("bytes_above") - distinct_bytes).alias("saved"),
    )
    return ConversationTrie(nodes, ends.select(F.col("conv").alias("conv_id"), F.col("key").alias("node")))


def ids_digest(ends: DataFrame) -> DataFrame:
    """For each ``node``, the SHA-256 of its conversations' ids, ascending and joined by commas, as ``sha256``.

    Runs of ids are joined where a range partitioning puts them; then each
    node's runs pass through one digest in order, without being gathered.
    """

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            bounds = [k for k in range(len(nodes)) if not k or nodes[k] != nodes[k - 1]] + [len(nodes)]
            rows = [(nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.string()))], ["node", "first", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if node == current:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(current, digest.hexdigest())])

    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = ends.select("node", F.col("conv_id").cast("long")).repartitionByRange(n, "node", "conv_id").sortWithinPartitions("node", "conv_id")
    runs = runs.mapInArrow(joined, "node binary, first long, ids string")
    return runs.repartition(n, "node").sortWithinPartitions("node", "first").mapInArrow(digested, "node binary, sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "sha256"])
