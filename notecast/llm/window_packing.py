"""Pack documents into training sequences without changing their order.

The token stream of a partition is cut into windows of at most ``length``
tokens. Cuts may fall after a document, after a sentence, or, where neither is
near, inside a long sentence; each kind has a price in tokens of padding. A
dynamic programme finds the cuts with the least padding plus prices.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from notecast.llm.batches import return_free_memory, small_batches
from notecast.llm.token_tables import Model, WordTable

# What a cut costs, in tokens of padding that it must save.
SENTENCE_CUT = 12
FORCED_CUT = 48
SENTENCE_ENDS = ".!?"
# Windows solved together; the last ones wait for the text that follows.
RUN_WINDOWS = 64
KEPT_WINDOWS = 4


def cut_windows(places: list[int], prices: list[float], length: int) -> list[int]:
    """The cheapest cuts of a stream, as indexes into ``places``.

    ``places`` rises from 0 to the stream's end in steps of at most ``length``;
    ``prices`` says what a cut there costs. A window from i to j leaves
    ``length - (places[j] - places[i])`` tokens of padding, so the best i for a
    j has the least cost(i) + places[i] among those in reach. These minima
    slide with j: a monotone queue yields each in constant time.
    """
    cost, came = [0.0] * len(places), [0] * len(places)
    reach: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(places)):
        place = places[j]
        while places[reach[0][1]] < place - length:
            reach.popleft()
        best, came[j] = reach[0]
        cost[j] = best + length - place + prices[j]
        ahead = cost[j] + place
        while reach and reach[-1][0] >= ahead:
            reach.pop()
        reach.append((ahead, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray,
               length: int) -> tuple[list[int], list[float]]:
    """Where the stream may be cut, and what each cut costs."""
    price = np.full(len(ids) + 1, np.inf)
    price[np.arange(0, len(price), max(1, length // 16))] = FORCED_CUT
    price[np.flatnonzero(np.isin(ids, sentence_ids)) + 1] = SENTENCE_CUT
    price[doc_ends] = 0
    price[[0, -1]] = 0
    places = np.flatnonzero(np.isfinite(price))
    return places.tolist(), price[places].tolist()


def tail_lengths(rest: int, length: int) -> list[int]:
    """Cut a short last window where powers of two, which need no padding, save more than they cost."""
    if rest == 0:
        return []
    power = 1 << (rest.bit_length() - 1)
    if power == rest or rest == length:
        return [rest]
    parts = tail_lengths(rest - power, length)
    padding = sum(0 if p & (p - 1) == 0 else length - p for p in parts)
    return [power, *parts] if padding + FORCED_CUT * len(parts) < length - rest else [rest]


class Stream:
    """Documents waiting to be cut, in order."""

    def __init__(self, length: int, sentence_ids: np.ndarray) -> None:
        self.length, self.sentence_ids = length, sentence_ids
        self.docs: list[tuple[int | None, np.ndarray, int]] = []  # id, tokens, tokens already packed
        self.waiting = 0
        self.sequences = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0))
        self.waiting += len(ids)

    def pack(self, last: bool):
        """Yield (doc_id, start, ids, doc_tokens, sequence, offset) of all pieces but the waiting end."""
        if not self.docs:
            return
        ids = np.concatenate([ids[done:] for _, ids, done in self.docs])
        ends = np.cumsum([len(ids) - done for _, ids, done in self.docs])
        places, prices = cut_places(ids, ends, self.sentence_ids, self.length)
        cuts = [places[i] for i in cut_windows(places, prices, self.length)]
        if last:
            start = cuts[-2]
            cuts[-1:] = (start + np.cumsum(tail_lengths(cuts[-1] - start, self.length))).tolist()
        else:
            cuts = cuts[:-KEPT_WINDOWS]
        doc, at = 0, 0
        for stop in cuts[1:]:
            first = at
            while at < stop:
                doc_id, tokens, done = self.docs[doc]
                size = min(len(tokens) - done, stop - at)
                yield doc_id, done, tokens[done:done + size], len(tokens), self.sequences, at - first
                at += size
                self.docs[doc] = doc_id, tokens, done + size
                doc += done + size == len(tokens)
            self.sequences += 1
        self.docs = self.docs[doc:]
        self.waiting -= at


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Pack every document, each closed by ``end_id``, into sequences of at most ``length`` tokens.

    One row comes back per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Null and empty texts hold
    only ``end_id``; repeated rows are packed as often as they occur. Other
    columns of ``docs`` are not read.

    Documents keep the order in which their partition stores them, so nothing
    is shuffled. A task holds some ``RUN_WINDOWS`` windows at a time.
    """
    model = Model(WordTable, tokenizer_path)

    def pack(batches):
        table = model.table()
        return_free_memory()  # a growing table leaves its smaller copies behind
        sentence_ids = np.concatenate([table.ids(mark) for mark in SENTENCE_ENDS])
        stream = Stream(length, sentence_ids)
        first = TaskContext.get().partitionId() << 33

        def rows(last: bool):
            columns = list(zip(*stream.pack(last)))
            if columns:
                doc_id, start, ids, doc_tokens, sequence, offset = columns
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
                     pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                     pa.array(doc_tokens, pa.int64()), pa.array([first + s for s in sequence], pa.int64()),
                     pa.array(offset, pa.int64())],
                    ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in small_batches(batches, "text"):
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                stream.add(doc_id, np.append(table.ids(text or ""), np.int32(end_id)))
                if stream.waiting >= RUN_WINDOWS * length:
                    yield from rows(last=False)
        yield from rows(last=True)

    return docs.select("doc_id", "text").mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
