"""Phrases whose words occur together more often than apart, with exact counts.

Texts are read once and become chunks of word numbers. Phrases grow by one
word a step: a phrase of m + 1 words is a pair of overlapping frequent phrases
of m words, so one packed 64-bit key holds it whatever its length, and phrases
with an infrequent part are never counted. Each chunk counts its keys in
counting quotient filters, one for each range of permuted keys. The filters of
a range merge in one task, which names the frequent keys and tells each chunk
the numbers of those it holds. No task sees a vocabulary larger than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.quotient_filters import merged, packed, permuted, restored, unpacked
from hourcast.llm.text_arrays import TextChunk, byte_classes, lower_ascii, run_hashes, runs, text_chunks
from hourcast.operators.ordering import rank_rows
from hourcast.session import checkpointed

LEAST_COUNT = 100
LONGEST = 5
REPORTED = 2000
UNDETERMINED = "und"
# Keys that the merge of one range is meant to hold; the number of ranges grows with the corpus.
RANGE_KEYS = 4_000_000
LEAST_RANGE_BITS = 8


def numbered_words(chunk: TextChunk) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The chunk's words as numbers from 1, with 0 between pieces; the distinct words in that order; their counts."""
    classes = byte_classes(space=b"\x20\x09", ends=b".,;:!?\x0a\x0b\x0c\x0d")
    starts, ends, first = runs(chunk, classes)
    is_word = classes[chunk.data[starts]] == 1
    hashes = run_hashes(chunk, starts[is_word], ends[is_word], fold=lower_ascii())
    _, sample, place, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    # One more 0 stands before each text.
    row = np.searchsorted(first, np.arange(len(starts)), side="right")
    numbers = np.zeros(len(starts) + chunk.rows, np.uint32)
    numbers[(np.arange(len(starts)) + row)[is_word]] = place + 1
    begin, size = starts[is_word][sample], (ends - starts)[is_word][sample]
    offsets = np.append(0, np.cumsum(size))
    letters = lower_ascii()[chunk.data[np.repeat(begin - offsets[:-1], size) + np.arange(offsets[-1])]].astype(np.uint8)
    words = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
    return numbers, words, counts


def without_gaps(numbers: np.ndarray) -> np.ndarray:
    """The numbers that have a neighbour, with a single 0 between stretches."""
    there = np.concatenate([[False], numbers != 0, [False]])
    paired = there[1:-1] & (there[:-2] | there[2:])
    return numbers[paired | np.append(False, paired[:-1])] * paired[paired | np.append(False, paired[:-1])]


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        languages = batch.column(0)
        for language in languages.unique():
            texts = batch.column(1).filter(pa.compute.equal(languages, language))
            for chunk in text_chunks(texts):
                numbers, words, counts = numbered_words(chunk)
                whole = pa.array([0, len(words)], pa.int32())
                columns = [
                    pa.array([number]),
                    pa.array([language.as_py()]),
                    pa.array([numbers.tobytes()], pa.binary()),
                    pa.ListArray.from_arrays(whole, words),
                    pa.ListArray.from_arrays(whole, pa.array(counts, pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "lang", "numbers", "words", "counts"])
                number += 1


def _renumber_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each chunk's own word numbers by the frequent words' global ones."""
    for batch in batches:
        found = []
        for numbers, places, ids in zip(*(batch.column(c) for c in ("numbers", "places", "ids"))):
            numbers, places = np.frombuffer(numbers.as_buffer(), np.uint32), places.values.to_numpy()
            table = np.zeros(max(numbers.max(initial=0), places.max(initial=0)) + 1, np.uint32)
            table[places] = ids.values.to_numpy()
            found.append(without_gaps(table[numbers]).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(found, pa.binary())], ["chunk", "numbers"])


def _pair_keys(numbers: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two numbers are neighbours, and the permuted keys of these pairs."""
    left, right = numbers[:-1], numbers[1:]
    at = np.flatnonzero((left != 0) & (right != 0))
    return at, permuted(left[at].astype(np.uint64) << np.uint64(bits) | right[at].astype(np.uint64), 2 * bits)


def _count_pairs(state: DataFrame, bits: int, range_bits: int) -> DataFrame:
    """One filter for each chunk and range that it has keys of."""
    rest = 2 * bits - range_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, numbers in zip(batch.column(0), batch.column(1)):
                _, keys = _pair_keys(np.frombuffer(numbers.as_buffer(), np.uint32), bits)
                keys, counts = np.unique(keys, return_counts=True)
                ranges = (keys >> np.uint64(rest)).astype(np.int64)
                keys = keys & np.uint64((1 << rest) - 1)
                bounds = np.append(np.flatnonzero(np.diff(ranges, prepend=-1)), len(keys)).tolist()
                filters = [packed(keys[a:b], counts[a:b], rest) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [pa.array(ranges[bounds[:-1]]), pa.array([chunk.as_py()] * len(filters), pa.int64()), pa.array(filters, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["range", "chunk", "filter"])

    return state.mapInArrow(count, "range long, chunk long, filter binary")


def _merge_ranges(filters: DataFrame, bits: int, range_bits: int, least: int) -> DataFrame:
    """The frequent keys with new numbers and counts (no chunk), and for each chunk those it holds."""
    rest = 2 * bits - range_bits

    def merge(group: pa.Table) -> pa.Table:
        at = group.column("range")[0].as_py()
        tables = [unpacked(data.as_py(), rest) for data in group.column("filter")]
        keys, counts = merged(tables)
        keys, counts = keys[counts >= least], counts[counts >= least]
        ids = 1 + at + (np.arange(len(keys), dtype=np.int64) << range_bits)
        rows = [(None, keys, ids, counts)] if len(keys) else []
        for chunk, (held, _) in zip(group.column("chunk").to_pylist() if rows else [], tables):
            place = np.minimum(np.searchsorted(keys, held), len(keys) - 1)
            hit = keys[place] == held
            if hit.any():
                rows.append((chunk, held[hit], ids[place[hit]], counts[:0]))
        whole = [(chunk, (k | np.uint64(at << rest)).view(np.int64), i, c) for chunk, k, i, c in rows]
        lists = pa.list_(pa.int64())
        return pa.table([pa.array([row[n] for row in whole], lists if n else pa.int64()) for n in range(4)], ["chunk", "keys", "ids", "counts"])

    return filters.groupBy("range").applyInArrow(merge, "chunk long, keys array<long>, ids array<long>, counts array<long>")


def _renumber_pairs(bits: int):
    """Replace each chunk's numbers by those of the frequent pairs that begin there."""

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for numbers, known, ids in zip(*(batch.column(c) for c in ("numbers", "keys", "ids"))):
                numbers = np.frombuffer(numbers.as_buffer(), np.uint32)
                known, ids = known.values.to_numpy().view(np.uint64), ids.values.to_numpy()
                order = np.argsort(known)
                at, keys = _pair_keys(numbers, bits)
                place = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
                new = np.zeros(len(numbers), np.uint32)
                new[at] = np.where(known[place] == keys, ids[place], 0)
                found.append(without_gaps(new).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(found, pa.binary())], ["chunk", "numbers"])

    return renumber


def _parts(bits: int):
    """The numbers of the two overlapping phrases that each key packs."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = restored(batch.column(0).to_numpy().view(np.uint64), 2 * bits)
            left, right = (keys >> np.uint64(bits)).astype(np.int64), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), *batch.columns[1:]], ["left", "right", "id", "a"])

    return split


def frequent_phrases(docs: DataFrame, lang_column: str, text_column: str, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """How many words each language has, and its phrases of 1, 2, ... words that occur at least ``least`` times.

    A phrase table has ``id``, ``lang``, ``phrase``, its count ``a``, its
    ``last`` word, and the counts of its first and of its last 1, 2, ... words
    in ``firsts`` and ``lasts``. All but the first name the two phrases
    ``left`` and ``right`` that are one word shorter.
    """
    language = F.coalesce(F.col(lang_column).cast("string"), F.lit(UNDETERMINED))
    schema = "chunk long, lang string, numbers binary, words array<string>, counts array<long>"
    chunks = checkpointed(docs.select(language.alias("lang"), F.col(text_column).alias("text")).mapInArrow(_read_chunks, schema))
    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "item"))
    words = words.select("chunk", "lang", (F.col("place") + 1).alias("place"), F.col("item.words").alias("word"), F.col("item.counts").alias("count"))
    totals = checkpointed(words.groupBy("lang", "word").agg(F.sum("count").alias("a")))
    sizes = totals.groupBy("lang").agg(F.sum("a").alias("n"))
    common = checkpointed(rank_rows(totals.where(F.col("a") >= least), [F.col("lang"), F.col("word")], name="id"))

    held = words.join(common, ["lang", "word"]).groupBy("chunk").agg(F.collect_list("place").alias("places"), F.collect_list("id").alias("ids"))
    state = chunks.select("chunk", "numbers").join(held, "chunk").mapInArrow(_renumber_words, "chunk long, numbers binary")
    counts = F.array("a")
    phrases = [common.select("id", "lang", F.col("word").alias("phrase"), "a", F.col("word").alias("last"), counts.alias("firsts"), counts.alias("lasts"))]
    corpus_words = totals.agg(F.sum("a")).first()[0] or 0
    for _ in range(1, longest):
        bits = int(phrases[-1].agg(F.max("id")).first()[0] or 0).bit_length()
        if not bits:
            break
        if bits > 32:
            raise ValueError("too many frequent phrases for 64-bit keys; raise the least count")
        state = checkpointed(state.where(F.length("numbers") > 0))
        range_bits = min(2 * bits, max(LEAST_RANGE_BITS, (corpus_words // RANGE_KEYS).bit_length()))
        found = checkpointed(_merge_ranges(_count_pairs(state, bits, range_bits), bits, range_bits, least))
        pairs = found.where("chunk is null").select(F.explode(F.arrays_zip("keys", "ids", "counts")).alias("x")).select("x.*")
        pairs = pairs.mapInArrow(_parts(bits), "left long, right long, id long, a long")
        left, right = phrases[-1].alias("l"), phrases[-1].alias("r")
        longer = pairs.alias("p").join(left, F.col("p.left") == F.col("l.id")).join(right, F.col("p.right") == F.col("r.id"))
        longer = longer.select(
            "p.id", "l.lang", F.concat_ws(" ", "l.phrase", "r.last").alias("phrase"), "p.a", "r.last",
            F.concat("l.firsts", F.array("p.a")).alias("firsts"), F.concat("r.lasts", F.array("p.a")).alias("lasts"), "p.left", "p.right",
        )
        phrases.append(checkpointed(longer))
        held = found.where("chunk is not null").groupBy("chunk")
        held = held.agg(F.flatten(F.collect_list("keys")).alias("keys"), F.flatten(F.collect_list("ids")).alias("ids"))
        state = state.join(held, "chunk").mapInArrow(_renumber_pairs(bits), "chunk long, numbers binary")
    return sizes, phrases


def collocations(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text", least: int = LEAST_COUNT, longest: int = LONGEST, top: int = REPORTED
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much oftener they occur than their parts suggest.

    Words are cut at blanks and tabs and compared without the case of A to Z;
    phrases don't cross ``.,;:!?`` or line ends. Returns ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its two parts at
    the cut that speaks least for it, the language's words ``n`` and ``score``
    = floor(1000 * a * n / (l * r)). A phrase that always occurs inside one
    longer phrase is left out.

    A null language is ``und``; null, empty and wordless texts hold no
    phrases. Repeated rows count as often as they occur. Other columns are
    ignored, and an empty table gives an empty result.
    """
    sizes, phrases = frequent_phrases(docs, lang_column, text_column, least, longest)
    candidates = None
    for k, found in enumerate(phrases[1:], start=2):
        if k < len(phrases):
            longer = phrases[k]
            inside = longer.select(F.col("left").alias("id"), "a").union(longer.select(F.col("right").alias("id"), "a"))
            found = found.join(inside, ["id", "a"], "left_anti")
        found = found.select("lang", "phrase", "a", "firsts", "lasts")
        candidates = found if candidates is None else candidates.union(found)
    if candidates is None:
        empty = "lang string, rank int, phrase string, a long, l long, r long, n long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    # Decimals keep products beyond 64 bits exact.
    cuts = F.expr("""
        transform(sequence(1, size(firsts) - 1), k -> named_struct(
            'score', cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))
                div (cast(firsts[k - 1] as decimal(19, 0)) * cast(lasts[size(lasts) - k - 1] as decimal(19, 0))),
            'k', k, 'l', firsts[k - 1], 'r', lasts[size(lasts) - k - 1]))""")
    scored = candidates.join(sizes, "lang").withColumn("cut", F.array_min(cuts))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
