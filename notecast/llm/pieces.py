"""Whole texts to sentencepiece ids and back."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from notecast.llm.batches import int_lists, with_results
from notecast.llm.token_tables import Model, PieceTable


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each text without begin or end ids, and decode the ids again.

    One row comes back per input row: ``doc_id``, ``ids`` (array<int>) and
    ``decoded``. A null or empty text gives no ids and an empty text. Other
    columns of ``docs`` are not read.

    Pieces of the model cannot reach from a word into the next word's space
    marker, so each worker keeps a table of distinct marked words, segments a
    word when it first sees it, and joins the ids back by position. No text
    leaves its partition.
    """
    model = Model(PieceTable, model_path)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        table = model.table()
        ids = [table.ids(text or "") for text in batch.column("text").to_pylist()]
        return [int_lists(ids, pa.int32()), pa.array(map(table.decode, ids), pa.string())]

    return with_results(docs, encode, "ids array<int>, decoded string")
