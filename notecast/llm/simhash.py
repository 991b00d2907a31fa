"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree on some of the blocks they are cut
into. Distinct fingerprints meet on every choice of such blocks, distances are
verified inside each meeting, and linked fingerprints form components.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notecast.llm.batches import few_texts_at_once, on_rows, staged, with_results
from notecast.llm.components import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
# Three blocks beyond the permitted differences: any close pair agrees on three
# of seven, which are 27 bits or more, so unrelated texts seldom meet.
BLOCKS = 7
# Fingerprints compared at once; larger meetings are split into pairs of cells.
CELL = 4096
HASHES = 1 << 16


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case, repeats counted."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-shingle_words]))
    ends = ends[shingle_words - 1:] - 1 if len(words) >= shingle_words else ends[-1:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES):
        hashes = np.array([digest(joined[a:z], 42) for a, z in
                           zip(starts[at:at + HASHES].tolist(), ends[at:at + HASHES].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns and ``fingerprint`` (its 64 bits as a long) for every row of ``docs``."""
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = [text_fingerprint(text or "", shingle_words) for text in batch.column("text").to_pylist()]
        return [pa.array(np.array(values, np.uint64).view(np.int64))]

    return with_results(docs, compute, "fingerprint long", carry)


def meeting_keys(fingerprint: Column, max_bits: int, blocks: int = BLOCKS) -> Column:
    """Numbers that two fingerprints share if they differ in at most ``max_bits`` bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << stop) - 1) ^ ((1 << start) - 1) for start, stop in zip(edges, edges[1:])]
    chosen = [sum(some) for some in combinations(masks, blocks - max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]
    return F.array(*(F.struct(F.lit(i).alias("choice"), fingerprint.bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                     for i, mask in enumerate(signed)))


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of at most ``max_bits`` bits that connect all that such links can connect.

    A breadth-first search: whatever is reached is compared only with what is
    not, so a dense group costs little more than its size.
    """
    links, rest = [], np.unique(values)
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            value, reached = reached[0], reached[1:]
            near = np.bitwise_count(rest ^ value) <= max_bits
            if near.any():
                links.extend((int(value), int(other)) for other in rest[near])
                reached, rest = np.concatenate((reached, rest[near])), rest[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Enough links (``a``, ``b``) of at most ``max_bits`` bits to connect all close fingerprints."""
    keyed = distinct.select("fingerprint", F.explode(meeting_keys(F.col("fingerprint"), max_bits)).alias("key"))
    keyed = keyed.select("fingerprint", "key.*")
    crowds = keyed.groupBy("choice", "bits").agg(F.count("*").alias("size")).where("size > 1")
    # A crowd larger than a cell meets as all pairs of its cells, so none is ever gathered whole.
    cells = F.ceil(F.col("size") / CELL).cast("int")
    # The keys are many times what is stored of the fingerprints, by which a join would be
    # judged small enough to gather on the driver; merging keeps them on the executors.
    met = (keyed.join(crowds.hint("merge"), ["choice", "bits"])
           .withColumn("cell", F.pmod(F.xxhash64("fingerprint"), cells).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), cells - 1)))
           .groupBy("choice", "bits", F.least("cell", "other"), F.greatest("cell", "other"))
           .agg(F.collect_list("fingerprint").alias("members")).select("members"))

    def link(batches):
        for batch in batches:
            members = batch.column("members")
            values = members.values.to_numpy(zero_copy_only=False).view(np.uint64)
            offsets = members.offsets.to_pylist()
            found = [x for a, z in zip(offsets, offsets[1:]) for x in spanning_links(values[a:z], max_bits)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return met.mapInArrow(link, "a long, b long")


def fingerprint_groups(marked: DataFrame, max_bits: int, first: Column) -> DataFrame:
    """``fingerprint``, ``first`` (an aggregate of its rows) and its component's ``root`` for those of ``marked``."""
    distinct = staged(marked.groupBy("fingerprint").agg(first.alias("first")))
    roots = component_roots(fingerprint_links(distinct, max_bits))
    return distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest doc_id reachable by
    links. Null, empty and blank texts have fingerprint 0 and link like any
    other. Repeated rows each come back. Only ``doc_id`` and ``text`` are read.

    Copies share a fingerprint and count once; everything after the first pass
    over the texts moves only fingerprints.
    """
    with few_texts_at_once(docs.sparkSession):
        marked = staged(fingerprints(docs, shingle_words))
    groups = fingerprint_groups(marked, max_bits, F.min("doc_id"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row with its smallest doc_id stays."""
    def firsts(rows: DataFrame) -> DataFrame:
        with few_texts_at_once(rows.sparkSession):
            marked = staged(fingerprints(rows, shingle_words, rows.columns)
                            .withColumn("row_number", F.monotonically_increasing_id()))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number"))
        kept = fingerprint_groups(marked, max_bits, first).groupBy("root").agg(
            F.min("first").alias("first")).select("first.row_number")
        # Row numbers are tiny beside texts, so a hash of them spares sorting the texts.
        return marked.join(kept.hint("shuffle_hash"), "row_number", "left_semi")

    return on_rows(docs, firsts)
