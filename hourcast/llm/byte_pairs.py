"""Byte-level BPE encoding and decoding of whole text columns.

Each distinct word of a batch is encoded once: all words' byte arrays are
folded together, every step merging each word's adjacent pair of lowest rank,
until no pair is in the vocabulary. Decoding concatenates the tokens' bytes.
Token ids travel as packed little-endian unsigned 32-bit numbers.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.text_arrays import TextChunk, mixed, run_hashes, text_chunks

# Character classes of the split pattern
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Longer words are merged one by one with a heap, as their number of steps grows with their length.
LONG_WORD = 100
# Text that is split at once; its arrays take about a hundred times as much memory.
CHUNK_BYTES = 1 << 20
# Words that a task remembers with their tokens; further ones are encoded again in each chunk.
REMEMBERED_WORDS = 500_000
_NO_PAIR = np.int64(1 << 30)


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (lines of base64 token and rank), in rank order."""
    lines = spark.read.text(path).collect() if "://" in path else open(path)
    pairs = [(line[0] if not isinstance(line, str) else line).split() for line in lines]
    return [base64.b64decode(token) for token, _ in sorted((p for p in pairs if p), key=lambda p: int(p[1]))]


@cache
def _char_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def split_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The split pattern's matches: byte starts, byte ends, and each text's first match (and the end)."""
    chars = np.frombuffer(chunk.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    byte_of = np.append(np.flatnonzero((chunk.data & 0xC0) != 0x80), len(chunk.data))
    bounds = np.searchsorted(byte_of, chunk.offsets)
    kind = _char_classes()[chars]
    start = np.ones(len(chars) + 1, bool)
    start[1:-1] = kind[1:] != kind[:-1]
    start[bounds] = True
    text_start = np.zeros(len(chars) + 1, bool)
    text_start[bounds] = True
    # White space before a word leaves its last character to the word if that is a blank, else to itself.
    word = np.flatnonzero(start[1:-1] & ~text_start[1:-1] & (kind[:-1] == SPACE)) + 1
    start[word - 1] = True
    start[word[chars[word - 1] == 32]] = False
    # A contraction matches only where a match begins at its apostrophe.
    quote = np.flatnonzero((chars == 39) & start[:-1])
    room = np.searchsorted(bounds, quote, side="right")
    room = bounds[np.minimum(room, len(bounds) - 1)] - quote
    padded = np.append(chars, [0, 0])
    for ending in CONTRACTIONS:
        hit = quote[room > len(ending)]
        for k, letter in enumerate(ending):
            hit = hit[padded[hit + 1 + k] == ord(letter)]
        start[hit + 1] = False
        start[hit + 1 + len(ending)] = True
    edges = np.flatnonzero(start)
    starts = byte_of[edges]
    return starts[:-1], starts[1:], np.searchsorted(starts[:-1], chunk.offsets)


class Encoder:
    """Encodes and decodes with the tokens of a vocabulary, given in rank order."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = ranks = {token: rank for rank, token in enumerate(tokens)}
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        pairs = {}
        for rank, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        # Hashes of words met so far, in ascending order, with their tokens' places; the last is no word.
        self.memory = (np.full(1, ~np.uint64(0)), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32))
        # An open-addressing table of pair to rank, filled one probe distance at a time.
        self.shift = np.uint64(64 - max(8, (4 * len(pairs)).bit_length()))
        self.keys = np.full((1 << int(64 - self.shift)) + 64, -1, np.int64)
        self.values = np.full(len(self.keys), _NO_PAIR, np.int64)
        left, rank = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        slot = self._slot(left)
        while len(left):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = left[free]
            settled = self.keys[slot] == left
            self.values[slot[settled]] = rank[settled]
            left, rank, slot = left[~settled], rank[~settled], slot[~settled] + 1

    def _slot(self, pair: np.ndarray) -> np.ndarray:
        return (mixed(pair.view(np.uint64)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's concatenation, or a number above all ranks."""
        pair = left << 32 | right
        slot = self._slot(pair)
        key = self.keys[slot]
        found = np.where(key == pair, self.values[slot], _NO_PAIR)
        open_ = np.flatnonzero((key != pair) & (key != -1))
        while len(open_):
            slot[open_] += 1
            key = self.keys[slot[open_]]
            hit = key == pair[open_]
            found[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (key != -1)]
        return found

    def merge_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words one after another, and each word's number of tokens."""
        sizes = ends - starts
        long = np.flatnonzero(sizes > LONG_WORD)
        done = [(np.full(len(ids), w), ids) for w in long for ids in [self._merge_long(data[starts[w] : ends[w]])]]
        short = np.flatnonzero(sizes <= LONG_WORD)
        sizes = sizes[short]
        owner = np.repeat(short, sizes)
        first = np.cumsum(sizes) - sizes
        ids = self.single[data[np.repeat(starts[short] - first, sizes) + np.arange(len(owner))]]
        rank = np.full(len(ids), _NO_PAIR)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.pair_ranks(ids[inner], ids[inner + 1])
        while len(ids):
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), first)
            open_ = best >> 32 < _NO_PAIR
            if not open_.all():
                kept = np.repeat(open_, np.diff(np.append(first, len(ids))))
                done.append((owner[~kept], ids[~kept]))
                moved = np.cumsum(kept) - 1
                owner, ids, rank = owner[kept], ids[kept], rank[kept]
                best, first = best[open_], moved[first[open_]]
                if not len(ids):
                    break
                at = moved[best & 0xFFFFFFFF]
            else:
                at = best & 0xFFFFFFFF
            ids[at] = best >> 32
            stays = np.ones(len(ids), bool)
            stays[at + 1] = False
            owner, ids, rank = owner[stays], ids[stays], rank[stays]
            at = at - np.arange(len(at))
            first = first - np.arange(len(first))
            # Only the pairs on both sides of a merged token are new.
            for left in (at, at - 1):
                inside = left[(left >= 0) & (left < len(ids) - 1)]
                same = owner[inside] == owner[inside + 1]
                rank[inside[same]] = self.pair_ranks(ids[inside[same]], ids[inside[same] + 1])
            last = at[(at == len(ids) - 1) | (owner[np.minimum(at + 1, len(ids) - 1)] != owner[at])]
            rank[last] = _NO_PAIR
        owner = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([i for _, i in done]) if done else np.zeros(0, np.int64)
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts))

    def _merge_long(self, word: np.ndarray) -> np.ndarray:
        parts = [bytes([b]) for b in word.tolist()]
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, k) for k in range(len(parts) - 1) if (r := self.ranks.get(parts[k] + parts[k + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k = heapq.heappop(heap)
            if not parts[k] or after[k] < 0 or parts[k] + parts[after[k]] != self.tokens[rank]:
                continue
            gone = after[k]
            parts[k], parts[gone] = self.tokens[rank], b""
            after[k] = after[gone]
            if after[k] >= 0:
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0 and after[left] >= 0 and (r := self.ranks.get(parts[left] + parts[after[left]])) is not None:
                    heapq.heappush(heap, (r, left))
        return np.array([self.ranks[p] for p in parts if p], np.int64)

    def _tokens_of(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each distinct word's tokens begin, how many they are, and the array that holds them.

        ``words`` are the words' hashes in ascending order.
        """
        known, begin, sizes, ids = self.memory
        at = np.searchsorted(known, words)
        new = np.flatnonzero(known[np.minimum(at, len(known) - 1)] != words)
        new_ids, new_sizes = self.merge_words(data, starts[new], ends[new])
        new_begin = len(ids) + np.cumsum(new_sizes) - new_sizes
        ids = np.concatenate([ids, new_ids.astype(np.uint32)])
        if len(known) + len(new) <= REMEMBERED_WORDS:
            columns = ((known, words[new]), (begin, new_begin), (sizes, new_sizes))
            known, begin, sizes = (np.insert(old, at[new], added) for old, added in columns)
            self.memory = known, begin, sizes, ids
            at = np.searchsorted(known, words)
            return begin[at], sizes[at], ids
        found_begin, found_sizes = begin[np.minimum(at, len(known) - 1)], sizes[np.minimum(at, len(known) - 1)]
        found_begin[new], found_sizes[new] = new_begin, new_sizes
        return found_begin, found_sizes, ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text; a null text has none."""
        for chunk in text_chunks(texts, CHUNK_BYTES):
            starts, ends, first = split_words(chunk)
            words, sample, place = np.unique(run_hashes(chunk, starts, ends), return_index=True, return_inverse=True)
            begin, sizes, ids = self._tokens_of(words, chunk.data, starts[sample], ends[sample])
            begin, sizes = begin[place], sizes[place]
            total = np.append(0, np.cumsum(sizes))
            ids = ids[np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])]
            for lo, hi in zip(total[first[:-1]], total[first[1:]]):
                yield ids[lo:hi]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(list(tokens))


def token_ids(text: Column, tokens: list[bytes]) -> Column:
    """The text's token ids as packed little-endian unsigned 32-bit numbers; empty for null or empty text."""
    tokens = tuple(tokens)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([ids.tobytes() for ids in _encoder(tokens).encode(texts)], pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def decoded(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that packed token ids stand for."""
    tokens = tuple(tokens)

    def decode(column: pa.Array) -> pa.Array:
        encoder = _encoder(tokens)
        return pa.array([encoder.decode(np.frombuffer(v.as_buffer(), "<u4")) if v.is_valid else None for v in column], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)
