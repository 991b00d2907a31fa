"""Token-id matrices for training: best-fit-decreasing packing.

Documents are split into pieces of at most one row of the matrix and the
longest pieces are placed first, each into the row that it fills best. A
segment tree over the rows' free space finds that row in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from notecast.llm.batches import int_lists, small_batches
from notecast.llm.token_tables import ByteTable, Model

# Rows filled together: bounds a task's memory.
GROUP_ROWS = 1024


class FreeSpace:
    """Open rows by free space, with the least space that is enough found by a segment tree."""

    def __init__(self, length: int) -> None:
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, space: int, by: int) -> None:
        node = self.leaves + space
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (space, row) of the fullest row that still holds ``size``."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return space, self.rows[space].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers, in the order of placing; no row's sizes exceed ``length``."""
    free, rows = FreeSpace(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        space, row = free.take(sizes[piece]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        free.put(space - sizes[piece], row)
    return rows


def token_matrices(docs: DataFrame, ranks_path: str, length: int = 2048) -> DataFrame:
    """Tokenize every document and pack it into rows of ``length`` ids.

    Each document ends with the first id that the vocabulary leaves free; that
    id also pads. One row comes back per row of the matrix: ``sequence_id``,
    ``ids`` (``length`` little-endian unsigned 16-bit ids), ``positions`` (as
    many numbers, 0 again at each piece), ``cu_seqlens`` (cumulative piece
    lengths from 0 to the row's tokens), and ``doc_ids`` and ``starts``, which
    say where each piece comes from. Documents longer than a row continue in
    other rows and lose nothing. Null and empty texts hold only the end id;
    repeated rows are packed as often as they occur. Other columns of ``docs``
    are not read.

    Nothing is shuffled; a task fills ``GROUP_ROWS`` rows at a time.
    """
    model = Model(ByteTable, ranks_path)

    def pack(batches):
        table = model.table()
        end = table.free_id
        if end > 0xFFFF:
            raise ValueError("the vocabulary does not fit 16-bit ids")
        made = TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        waiting = 0

        def rows():
            nonlocal made
            packed = best_fit([len(ids) for _, _, ids in pieces], length)
            for at in range(0, len(packed), 256):
                some = packed[at:at + 256]
                ids = np.full((len(some), length), end, "<u2")
                positions = np.zeros((len(some), length), "<u2")
                ends = []
                for row, members in enumerate(some):
                    borders = np.cumsum([0, *(len(pieces[i][2]) for i in members)])
                    for i, start, stop in zip(members, borders, borders[1:]):
                        ids[row, start:stop] = pieces[i][2]
                        positions[row, start:stop] = np.arange(stop - start)
                    ends.append(borders)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(made, made + len(some)), pa.int64()),
                     pa.array([r.tobytes() for r in ids], pa.binary()),
                     pa.array([r.tobytes() for r in positions], pa.binary()), int_lists(ends, pa.int32()),
                     pa.array([[pieces[i][0] for i in m] for m in some], pa.list_(pa.int64())),
                     pa.array([[pieces[i][1] for i in m] for m in some], pa.list_(pa.int64()))],
                    ["sequence_id", "ids", "positions", "cu_seqlens", "doc_ids", "starts"])
                made += len(some)
            pieces.clear()

        for batch in small_batches(batches, "text"):
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = np.append(table.ids(text or ""), np.int32(end))
                for start in range(0, len(ids), length):
                    pieces.append((doc_id, start, ids[start:start + length]))
                waiting += len(ids)
                if waiting >= GROUP_ROWS * length:
                    yield from rows()
                    waiting = 0
        if pieces:
            yield from rows()

    return docs.select("doc_id", "text").mapInArrow(
        pack, "sequence_id long, ids binary, positions binary, cu_seqlens array<int>, "
              "doc_ids array<long>, starts array<long>")
