"""Conversations rebuilt from messages that quote each other.

A message's lines are split by their quote level (the number of leading ``>``)
into passages. Passages are normalised and hashed; a quoted passage belongs to
the latest earlier message that wrote it as its own text. Where several did,
the next deeper quotation decides: it is what the right one answered. The
message quoted at the lowest level is the one replied to, and following
replies upward leads to the message that opened the conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.operators.ordering import rank_rows, running_totals
from hourcast.session import checkpointed

_MARKS = re.compile(r"(?:[ \t]?>)+")
# A line such as "On Monday, Ann wrote:" that introduces a quotation.
_ATTRIBUTION = re.compile(r"\s*\S.*\b(?:wrote|writes|said)\s*:\s*$", re.IGNORECASE)


def passages(text: str) -> list[tuple[int, str]]:
    """Runs of non-blank lines of one quote level, in order, without their marks.

    A line that introduces a deeper quotation belongs to neither side.
    """
    found: list[tuple[int, list[str]]] = []
    open_ = False
    for line in text.splitlines():
        marks = _MARKS.match(line)
        level = marks.group().count(">") if marks else 0
        content = line[marks.end() :] if marks else line
        if not content.strip():
            open_ = False
            continue
        if found and level > found[-1][0] and _ATTRIBUTION.match(found[-1][1][-1]):
            found[-1][1].pop()
            if not found[-1][1]:
                found.pop()
            open_ = False
        if not open_ or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(content.strip())
        open_ = True
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_hash(passage: str) -> bytes:
    """Equal for passages that differ only in line breaks, spacing and letter case."""
    return blake2b(" ".join(passage.split()).casefold().encode(), digest_size=16).digest()


def answered_hashes(levels: Sequence[int], hashes: Sequence[bytes]) -> list[bytes | None]:
    """For each passage, the hash of what it answers: the first passage of the nearest quotation one level deeper.

    A quotation that follows counts before one that precedes.
    """
    found: list[bytes | None] = [None] * len(levels)
    for order in (range(len(levels)), range(len(levels) - 1, -1, -1)):
        first: dict[int, bytes] = {}
        last = None
        for k in order:
            # Forwards a run keeps its first passage; backwards each one replaces the passage after it.
            if order.step < 0 or levels[k] != last:
                first[levels[k]] = hashes[k]
            last = levels[k]
            found[k] = first.get(levels[k] + 1, found[k])
    return found


_PART = "struct<level int, text string, hash binary, answered binary>"
_PASSAGES = pa.list_(pa.struct([("level", pa.int32()), ("text", pa.string()), ("hash", pa.binary()), ("answered", pa.binary())]))


def _passage_lists(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        parts = passages(text or "")
        hashes = [passage_hash(p) for _, p in parts]
        answered = answered_hashes([level for level, _ in parts], hashes)
        rows.append([{"level": level, "text": p, "hash": h, "answered": a} for (level, p), h, a in zip(parts, hashes, answered)])
    return pa.array(rows, _PASSAGES)


def _latest_writers(quoted: DataFrame, written: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``origin``, the latest earlier row of ``written`` with equal keys, and ``among``, how many such rows there are.

    Both kinds of rows are numbered in time together. The count of writers up
    to a quotation then names its origin, so a phrase that everybody writes
    and quotes joins one row, not all of them.
    """
    events = written.select(*keys, "_sent", F.lit(1).alias("_writes")).distinct()
    events = events.unionByName(quoted.select(*keys, "_sent", F.lit(0).alias("_writes")).distinct())
    placed = rank_rows(events, [F.col("_sent"), F.col("_writes")], by=keys, name="_place")
    placed = checkpointed(running_totals(placed, "_place", {"among": F.col("_writes")}, by=keys))
    writers = placed.where("_writes = 1").select(*keys, "among", F.col("_sent").alias("origin"))
    found = placed.where("_writes = 0 and among > 0").join(writers, [*keys, "among"]).select(*keys, "_sent", "among", "origin")
    return quoted.join(found, [*keys, "_sent"], "left")


def link_quotations(
    messages: DataFrame, sent: Sequence[Column], id_column: str, text_column: str = "text", within: Sequence[str] = ()
) -> DataFrame:
    """Rebuild conversations from messages whose quotations show what they answer.

    ``sent``, columns of one type, orders messages in time, ties by id; a
    quotation can only come from an earlier message. ``within`` names columns, such as a mailing list, whose messages quote
    each other; without them all messages do. Returns the messages' columns,
    with ``text_column`` holding only their own words, and:

    * ``reply_to``: the message answered, null for one that opens a conversation
    * ``conversation_id``: the message that opened it
    * ``depth``: replies between the two
    * ``position``: from 1, opening message first and every reply after the message it answers
    * ``linked_quotes``, ``unlinked_quotes``: distinct quoted passages with and without a known origin

    A null or empty text quotes nothing and leaves an empty text. Rows that
    repeat an id are one message, of which one row stays. Messages with a null
    id are left out. Input columns named like the added ones are replaced.
    """
    added = ["reply_to", "conversation_id", "depth", "position", "linked_quotes", "unlinked_quotes"]
    messages = messages.drop(*added).where(F.col(id_column).isNotNull())
    kept = messages.columns
    parts = F.arrow_udf(_passage_lists, f"array<{_PART}>")(text_column)
    parsed = messages.dropDuplicates([id_column]).withColumns(
        {"_id": F.col(id_column), "_sent": F.struct(F.array(*sent).alias("at"), F.col(id_column).alias("id")), "_scope": F.struct(F.lit(0), *within), "_parts": parts}
    )
    parsed = checkpointed(parsed)
    quoted = parsed.select("_id", "_sent", "_scope", F.explode("_parts").alias("part")).select(
        "_id", "_sent", "_scope", "part.level", "part.hash", "part.answered"
    )
    written = quoted.where("level = 0")
    quoted = quoted.where("level > 0").groupBy("_id", "_sent", "_scope", "hash").agg(F.min(F.struct("level", "answered")).alias("least")).select("*", "least.*")
    linked = _latest_writers(quoted.drop("least"), written, ["_scope", "hash"]).withColumnsRenamed({"origin": "_origin", "among": "_among"})
    linked = _latest_writers(linked, written.where("answered is not null"), ["_scope", "hash", "answered"])
    linked = linked.withColumns({"among": F.coalesce("among", "_among"), "origin": F.coalesce("origin", "_origin")})
    # The passage with the fewest possible origins tells best which message was answered, then the latest origin.
    surest = F.when(F.col("origin").isNotNull(), F.struct(-F.col("level"), -F.col("among"), "origin"))
    known = F.count("origin")
    replies = linked.groupBy("_id").agg(
        F.max_by("origin.id", surest).alias("reply_to"), known.alias("linked_quotes"), (F.count(F.lit(1)) - known).alias("unlinked_quotes")
    )
    roots = _conversations(checkpointed(parsed.select("_id").join(replies.select("_id", "reply_to"), "_id", "left")))

    own = F.filter("_parts", lambda p: p["level"] == 0)
    own_text = F.array_join(F.transform(own, lambda p: p["text"]), "\n\n")
    threads = parsed.join(replies, "_id", "left").join(roots, "_id").withColumns(
        {text_column: own_text, "linked_quotes": F.coalesce("linked_quotes", F.lit(0)), "unlinked_quotes": F.coalesce("unlinked_quotes", F.lit(0))}
    )
    threads = threads.select(*kept, "_sent", *[c for c in added if c != "position"])
    return rank_rows(threads, [F.col("depth"), F.col("_sent")], by=["conversation_id"]).select(*kept, *added)


def _conversations(replies: DataFrame) -> DataFrame:
    """Each message's opening message and depth, doubling the reach of every step upward.

    Messages that have reached their opening message rest, so later rounds only
    move the ends of long conversations.
    """
    reach = replies.select("_id", F.coalesce("reply_to", "_id").alias("up"), F.col("reply_to").isNotNull().cast("int").alias("depth"))
    settled, moving = reach.where("depth = 0"), reach.where("depth > 0")
    while moving.take(1):
        above = settled.union(moving).select(F.col("_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = moving.join(above, "up").select("_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "more")
        moved = checkpointed(moved)
        settled = settled.union(moved.where("more = 0").drop("more"))
        moving = moved.where("more > 0").drop("more")
    return settled.select("_id", F.col("up").alias("conversation_id"), "depth")
