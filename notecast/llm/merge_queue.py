"""Whole texts to byte-level BPE ids and back, with a queue of merge ranks.

Pairs that could merge wait in a bucket for their merge's rank, and a bitmap in
two layers tells the lowest rank in use by two find-first-set steps. A bucket is
merged at once for all words of a batch, and a merge touches only the parts
beside it. Time grows with the length of a word, not with its square: a text
without spaces costs no more per byte than prose.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from notecast.llm.batches import BLOCK_CHARS, with_results, word_blocks
from notecast.llm.token_tables import KEPT_CHUNKS, MAX_CHUNKS, ByteTable, Model, packed

WORD_BITS = 8  # ranks that share a word of the bitmap's lower layer, as a power of two
LOW = (1 << WORD_BITS) - 1


class RankQueue:
    """Places that wait under each merge rank; the lowest rank comes first."""

    def __init__(self) -> None:
        self.places: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}  # a bit for each rank in use
        self.used = 0  # a bit for each word that is not zero

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            bucket = self.places.get(rank)
            if bucket is None:
                self.places[rank] = [places[start:stop]]
                high = rank >> WORD_BITS
                self.words[high] = self.words.get(high, 0) | 1 << (rank & LOW)
                self.used |= 1 << high
            else:
                bucket.append(places[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and the places that were added under it, in order."""
        high = (self.used & -self.used).bit_length() - 1
        word = self.words[high]
        rank = high << WORD_BITS | (word & -word).bit_length() - 1
        self.words[high] = word & word - 1
        if not self.words[high]:
            self.used ^= 1 << high
        bucket = self.places.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class Merges:
    """What two neighbouring tokens merge to, for a vocabulary whose ids are its ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values()) + 2
        self.never = self.size - 1  # no token: stands beyond the ends of a word
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        found = sorted((ranks[token[:i]] * self.size + ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array([*found, (self.size ** 2, self.never)], np.int64).T.copy()

    def ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left * self.size + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.merged[at], self.never)

    def merge(self, words: Sequence[bytes]) -> list[bytes]:
        """Each word's packed ids after merging its lowest-ranked pair, leftmost first, until none is left."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        size, never = int(ends[-1]), self.never
        # Parts are linked by the places where they begin. The last place stands beyond all words.
        ids = np.append(self.bytes[np.frombuffer(b"".join(words), np.uint8)], never)
        word = np.repeat(np.arange(len(words)), lengths)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = after[size] = before[ends - lengths] = size
        waits = self.ranks(ids, ids[after])  # the rank under which a part and the next one wait
        queue = RankQueue()
        some = np.flatnonzero(waits != never)
        if len(some):
            queue.add(waits[some], some)
        while queue.used:
            rank, places = queue.pop()
            places = places[waits[places] == rank]  # others are stale: a part has merged otherwise since
            if len(places) > 1:
                places, later = self.in_turn(rank, places, ids, after, before, word)
                if len(later):
                    queue.add(np.full(len(later), rank), later)
            taken = after[places]
            end = after[taken]
            ids[places], ids[taken], waits[taken] = rank, never, never
            after[places], before[end] = end, places
            left = before[places]
            changed = np.concatenate((places, left))
            now = self.ranks(ids[changed], ids[after[changed]])
            waits[changed] = now
            some = now != never
            if some.any():
                queue.add(now[some], changed[some])
        left = np.flatnonzero(ids[:size] != never)
        data, cuts = ids[left].astype(np.int32).tobytes(), (4 * np.searchsorted(left, ends)).tolist()
        return [data[start:stop] for start, stop in zip([0, *cuts], cuts)]

    def in_turn(self, rank, places, ids, after, before, word) -> tuple[np.ndarray, np.ndarray]:
        """Which of the places merge now, and which wait until lower ranks of their word are done."""
        at = np.arange(len(places))
        chained = np.append(False, after[places[:-1]] == places[1:])
        if chained.any():  # of equal tokens in a row, every second one is taken by the one before
            places = places[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
        words = word[places]
        again = np.append(False, words[1:] == words[:-1])
        if not again.any():
            return places, places[:0]
        # A merge can bring up a lower rank, which its word's later merges have to wait for.
        left = ids[before[places]]
        beside = np.append(False, after[after[places[:-1]]] == places[1:])
        lowest = np.minimum(self.ranks(np.where(beside, rank, left), rank), self.ranks(rank, ids[after[after[places]]]))
        lower = np.cumsum(lowest < rank)
        before_word = np.maximum.accumulate(np.where(again, 0, lower - (lowest < rank)))
        waiting = lower - (lowest < rank) > before_word
        return places[~waiting], places[waiting]


class MergeTable(dict):
    """Chunk -> its packed ids, for a tiktoken rank file. Each worker merges a chunk once.

    A chunk is a word with the white space before it; no token reaches out of it.
    """

    MATCHES = regex.compile(ByteTable.PATTERN)

    def __init__(self, model: bytes) -> None:
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, model.splitlines())}
        self.whole = {token: packed([rank]) for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merges = Merges(ranks)

    def add(self, chunks: Iterable[str]) -> None:
        """Merge each match of the split pattern by itself and keep the chunks' ids."""
        matches = {chunk: [match.encode() for match in self.MATCHES.findall(chunk)] for chunk in chunks}
        ids = {match: self.whole.get(match) for found in matches.values() for match in found}
        parted = [match for match, whole in ids.items() if whole is None]
        if parted:
            ids.update(zip(parted, self.merges.merge(parted)))
        for chunk, found in matches.items():
            self[chunk] = b"".join(map(ids.__getitem__, found))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text. Texts are walked in blocks whose new chunks are merged together."""
        parts: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0

        def settle() -> None:
            if len(self) > MAX_CHUNKS:
                for chunk in list(islice(self, KEPT_CHUNKS, None)):
                    del self[chunk]
            self.add({chunk for _, chunks in waiting for chunk in chunks}.difference(self))
            for at, chunks in waiting:
                parts[at] += map(self.__getitem__, chunks)
            waiting.clear()

        for at, text in enumerate(texts):
            for block in word_blocks(text):
                waiting.append((at, ByteTable.CHUNK.findall(block)))
                size += len(block)
                if size >= 4 * BLOCK_CHARS:
                    settle()
                    size = 0
        settle()
        return [np.frombuffer(b"".join(found), np.int32) for found in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_bytes(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for every row of ``docs``.

    ``ids`` packs the ids as little-endian unsigned 32-bit integers, and
    ``decoded`` holds the bytes they stand for, which are those of the text.
    Strings of special tokens are ordinary text. A null or empty text gives two
    empty values. Repeated rows are encoded one by one; other columns of
    ``docs`` are not read. A word is merged whole and takes about 100 bytes of
    memory for each of its own.
    """
    model = Model(MergeTable, ranks_path)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        table = model.table()
        ids = table.encode([text or "" for text in batch.column("text").to_pylist()])
        return [pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                pa.array(map(table.decode, ids), pa.binary())]

    return with_results(docs, encode, "ids binary, decoded binary")
