"""Byte-level BPE by merge ranks against the library that defines it. All texts are made up."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from notecast.llm import queries
from notecast.llm.batches import BLOCK_CHARS
from notecast.llm.merge_queue import MergeTable, encode_bytes
from notecast.llm.token_tables import ByteTable, Model

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = [None, "", " ", "\n\n", "a  b ", "tab\tand no-break", "中文字符 текст 😀", "<|endoftext|>", "it's we'll\x1c", "same", "same"]


@pytest.fixture(scope="module")
def model():
    table = Model(MergeTable, PATH).table()
    ranks = {token: rank for rank, token in table.tokens.items()}
    return tiktoken.Encoding("made", pat_str=ByteTable.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(model):
    table, rng = Model(MergeTable, PATH).table(), random.Random(1)
    letters = [*"aaaabbbcé\n\t.,'s7²ß▁́İΣ中😀<|>\xa0", "ab", "  "]
    made = ["".join(rng.choices(letters[:rng.randrange(1, len(letters))], k=rng.randrange(60))) for _ in range(4000)]
    made += ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(200))) for _ in range(1000)]
    for text, ids in zip(made, table.encode(made)):
        assert ids.tolist() == model.encode_ordinary(text), text


@pytest.mark.parametrize("text", ["a" * 50_001, "ab" * 30_000, "the" * 20_000, "one word more. " * (BLOCK_CHARS // 8)])
def test_long_words_and_texts(model, text):
    assert Model(MergeTable, PATH).table().encode([text])[0].tolist() == model.encode_ordinary(text)


def test_a_full_table_forgets_and_goes_on(model, monkeypatch):
    monkeypatch.setattr("notecast.llm.merge_queue.MAX_CHUNKS", 3)
    monkeypatch.setattr("notecast.llm.merge_queue.KEPT_CHUNKS", 1)
    table = MergeTable(Model(MergeTable, PATH).content)
    for text in ("one two three four five", "six one seven two"):
        assert table.encode([text])[0].tolist() == model.encode_ordinary(text)


def test_documents_round_trip(spark, model):
    rows = [(i, text, b"x", "y") for i, text in enumerate(ODD)] + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, decoded string").repartition(3)
    found = encode_bytes(docs, PATH).collect()
    texts = {row[0]: row[1] or "" for row in rows}
    assert sorted(map(str, texts)) == sorted(str(row.doc_id) for row in found)
    for row in found:
        ids = model.encode_ordinary(texts[row.doc_id])
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == ids
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert encode_bytes(docs.limit(0), PATH).count() == 0


def test_digests_of_documents(spark, model, scratch_dir):
    spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in queries.byte_digests(spark, scratch_dir).collect():
        text = ODD[row.doc_id] or ""
        ids = model.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
