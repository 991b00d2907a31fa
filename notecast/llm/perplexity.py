"""Text quality by the perplexity of a language model of trusted documents.

The model predicts each character from the four before it, with interpolated
modified Kneser-Ney smoothing. Its n-grams are counted in shards that grow with
the corpus, and none is ever sent whole to a task: documents are packed into
chunks, each chunk asks every shard once for the n-grams that it holds, and only
their costs return to it. The text itself is stored once and not moved again.

Trusted texts are dealt to two halves with a model each. Every document is
scored by the model of the half that its text is not in, so trusted documents
are as new to their model as all others, and their quantiles are fair limits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from notecast.llm.batches import few_texts_at_once, small_batches, small_table, staged, staged_by
from notecast.llm.token_tables import forget_tables

ORDER = 5
CHARACTERS = 0x110000
# An n-gram is one number with this many bits for each character. Characters beyond the
# first 3,840, which is where Indic scripts end, share the other 256 codes.
BITS = 12
PLAIN = (1 << BITS) - 256
# A chunk holds about this much text, read in parts of so much, and a shard the n-grams of about so much.
CHUNK_BYTES = 16 << 20
PART_BYTES = 1 << 20
SHARD_BYTES = 16 << 20
# Costs return in steps of this part of a unit, as 16-bit numbers.
COST_STEPS = 2048
# Documents fail outside these quantiles of their language's trusted documents:
# below are texts that are too predictable, above are debris.
QUANTILES = [0.001, 0.999]
# Short texts scatter more: distances from the median count by this power of the length.
LENGTH_POWER = 0.25
# All trusted documents count as so many texts of each language: few texts settle
# a median, but outer quantiles take about a thousand.
MEDIAN_TEXTS, SPREAD_TEXTS = 1, 1000


def gram_numbers(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of all texts the number of the n-gram that it ends, and each text's length.

    Texts begin after empty lines.
    """
    before = "\n" * (ORDER - 1)
    lengths = np.array([len(text or "") for text in texts], np.int64)
    codes = np.frombuffer("".join(before + (text or "") for text in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(codes < PLAIN, codes, PLAIN + codes % 256).astype(np.int64)
    numbers = codes[:len(codes) - ORDER + 1]
    for i in range(1, ORDER):
        numbers = numbers << BITS | codes[i:len(codes) - ORDER + 1 + i]
    inside = np.ones(len(numbers), bool)  # without those that reach from one text into the next
    ends = np.cumsum(lengths + ORDER - 1)[:-1]
    inside[(ends[:, None] - np.arange(1, ORDER)).ravel()] = False
    return numbers[inside] if len(codes) else codes, lengths


def shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    """N-grams with the same third and fourth character share a shard, and with them all their longer contexts."""
    middle = grams >> BITS & (1 << 2 * BITS) - 1
    return (middle * 2654435761 >> 7) % shards


def pack(values: np.ndarray) -> bytes:
    """Sorted or small whole numbers in little space: their differences by bytes of equal weight, compressed."""
    planes = np.diff(values.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel())


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs or the sum of its weights."""
    if weights is None:
        return np.unique(values, return_counts=True)
    order = np.argsort(values, kind="stable")
    values = values[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights[:0]


def found_at(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


def pack_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` in chunks: ``chunk``, its ``rows`` as compressed Arrow data, their ``ids`` and ``bytes`` of text."""
    def chunk(batches: list[pa.RecordBatch], size: int) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        with pa.ipc.new_stream(sink, batches[0].schema, options=options) as out:
            for batch in batches:
                out.write_batch(batch)
        ids = pa.concat_arrays([batch.column("doc_id") for batch in batches])
        return pa.RecordBatch.from_arrays(
            [pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.ListArray.from_arrays([0, len(ids)], ids),
             pa.array([size])], ["rows", "ids", "bytes"])

    def pack_rows(batches):
        forget_tables()
        waiting, size = [], 0
        for batch in small_batches(batches, "text", PART_BYTES):
            waiting.append(batch)
            size += batch.column("text").nbytes
            if size >= CHUNK_BYTES:
                yield chunk(waiting, size)
                waiting, size = [], 0
        if waiting:
            yield chunk(waiting, size)

    kind = StructType().add("rows", "binary").add("ids", ArrayType(docs.schema["doc_id"].dataType)).add("bytes", "long")
    return docs.mapInArrow(pack_rows, kind).withColumn("chunk", F.monotonically_increasing_id())


def with_trusted(chunks: DataFrame, labels: DataFrame) -> DataFrame:
    """Chunks with the places of their ``trusted`` rows. Only ids and places are moved, no text."""
    places = chunks.select("chunk", F.posexplode("ids").alias("place", "doc_id"))
    # Labels grow with the documents, so they are never sent to every task.
    found = staged(places.join(trusted_ids(labels).hint("merge"), "doc_id").groupBy("chunk").agg(
        F.collect_list("place").alias("trusted")))
    return chunks.join(found.hint("merge"), "chunk", "left").select(*chunks.columns, "trusted")


def chunk_rows(rows: pa.Scalar) -> Iterator[pa.RecordBatch]:
    return iter(pa.ipc.open_stream(rows.as_buffer()))


def chunk_grams(rows: pa.Scalar) -> np.ndarray:
    """The distinct n-grams of a chunk, in order."""
    found = [pd.unique(gram_numbers(batch.column("text").to_pylist())[0]) for batch in chunk_rows(rows)]
    return np.unique(np.concatenate(found))


def marks(places: Sequence[int] | None, size: int) -> np.ndarray:
    found = np.zeros(size, bool)
    found[places or []] = True
    return found


def trusted_grams(rows: pa.Scalar, places: Sequence[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a chunk's trusted texts, and how often each half holds them (in two columns)."""
    grams, counts = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
    known, start = marks(places, sum(batch.num_rows for batch in chunk_rows(rows))), 0
    for batch in chunk_rows(rows):
        trusted = batch.filter(pa.array(known[start:start + batch.num_rows]))
        start += batch.num_rows
        halves = trusted.column("text_key").to_numpy() & 1
        texts = np.array(trusted.column("text").to_pylist(), object)
        for half in (0, 1):
            found, times = counted(gram_numbers(texts[halves == half].tolist())[0])
            grams.append(found)
            counts.append(np.stack([times, 0 * times][::1 - 2 * half], 1))
    return counted(np.concatenate(grams), np.concatenate(counts))


def discounts(n: Sequence[int]) -> list[float]:
    """What is taken from counts of 0, 1, 2 and more, given how many n-grams occur one to four times."""
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    return [0.0, *(min(k, max(0.0, k - (k + 1) * share * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3))]


class Level:
    """N-grams of one length with their counts, and what their contexts spare for shorter ones."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, taken: list[float]) -> None:
        self.grams, self.counts, self.taken = grams, counts, np.array(taken)
        self.contexts, sums = counted(grams >> BITS, np.stack([counts, self.taken[np.minimum(counts, 3)]], 1))
        self.totals, self.spared = sums.T

    def chances(self, grams: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The chance of each n-gram's last character, given that under the next shorter context."""
        at, known = found_at(self.contexts, grams >> BITS)
        if not known.any():
            return lower
        place, seen = found_at(self.grams, grams)
        count = np.where(seen, self.counts[place], 0)
        chance = (count - self.taken[np.minimum(count, 3)] + self.spared[at] * lower) / self.totals[at]
        return np.where(known, chance, lower)


def shorter(grams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams without their first character, now of ``length``, and after how many characters each occurs."""
    return counted(grams & (1 << length * BITS) - 1)


def levels_above(grams: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(n-grams, counts) of the lengths 5, 4 and 3, which a shard holds whole."""
    found = [(grams[counts > 0], counts[counts > 0])]
    for length in (ORDER - 1, ORDER - 2):
        found.append(shorter(found[-1][0], length))
    return found


def times(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def count_model(chunks: DataFrame, shards: int) -> tuple[DataFrame, list[tuple[list[Level], list[list[float]]]]]:
    """The counts of trusted n-grams by shard, and for each half its short levels and the discounts of the others.

    The levels of one and two characters are small: they have at most one entry
    for each pair of characters.
    """
    def count(batches):
        forget_tables()
        for batch in batches:
            for rows, places in zip(batch.column("rows"), batch.column("trusted").to_pylist()):
                grams, counts = trusted_grams(rows, places)
                shard = shard_of(grams, shards)
                for own in np.unique(shard).tolist():
                    some = shard == own
                    yield shard_row(own, grams[some], counts[some])

    def shard_row(shard: int, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), *(pa.array([pack(x)], pa.binary()) for x in (grams, *counts.T))],
            ["shard", "grams", "count_0", "count_1"])

    def add(batches):
        parts = {}
        for batch in batches:
            for row in batch.to_pylist():
                parts.setdefault(row["shard"], []).append(row)
        for shard, rows in parts.items():
            yield shard_row(shard, *counted(
                np.concatenate([unpack(row["grams"]) for row in rows]),
                np.concatenate([np.stack([unpack(row[f"count_{half}"]) for half in (0, 1)], 1) for row in rows])))

    kind = "shard int, grams binary, count_0 binary, count_1 binary"
    model = staged(chunks.where("trusted IS NOT NULL").select("rows", "trusted").mapInArrow(count, kind).repartitionById(shards, "shard").mapInArrow(add, kind))

    def tally(batches):
        """How many n-grams occur one to four times by length, and after how many characters each pair occurs."""
        for batch in batches:
            for row in batch.to_pylist():
                for half in (0, 1):
                    levels = levels_above(unpack(row["grams"]), unpack(row[f"count_{half}"]))
                    pairs, after = shorter(levels[-1][0], 2)
                    keys = np.concatenate([-1 - np.arange(12), pairs])
                    values = np.concatenate([np.ravel([times(counts) for _, counts in levels]), after])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), half, np.int32)), pa.array(keys),
                                                      pa.array(values.astype(np.int64))], ["half", "key", "value"])

    sums = model.mapInArrow(tally, "half int, key long, value long").groupBy("half", "key").agg(F.sum("value")).toArrow()
    half, key, value = (column.to_numpy() for column in sums.columns)
    found = []
    for own in (0, 1):
        keys, values = key[half == own], value[half == own]
        order = np.argsort(keys)
        keys, values = keys[order], values[order]
        counts = np.zeros(12, np.int64)
        counts[-1 - keys[keys < 0]] = values[keys < 0]
        pairs, after = keys[keys >= 0], values[keys >= 0]
        single = shorter(pairs, 1)
        low = [Level(grams, n, discounts(times(n))) for grams, n in (single, (pairs, after))]
        found.append((low, [discounts(part) for part in counts.reshape(3, 4).tolist()]))
    return model, found


def gram_costs(grams: np.ndarray, known: np.ndarray, counts: np.ndarray, low: list[Level],
               taken: list[list[float]]) -> np.ndarray:
    """Minus the log of the chance of each n-gram's last character, from the counts of its shard."""
    high = [Level(*level, own) for level, own in zip(levels_above(known, counts), taken)]
    chance = np.full(len(grams), 1 / CHARACTERS)
    for length, level in enumerate([*low, *reversed(high)], 1):
        chance = level.chances(grams & (1 << length * BITS) - 1, chance)
    return -np.log(chance)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Documents labelled good and harmless in every row that names them."""
    return labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")).where(
        "doc_id IS NOT NULL AND quality = 1 AND toxic = 0").select("doc_id")


def text_surprise(docs: DataFrame, labels: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The ``carry`` columns, ``trusted``, ``text_key``, ``length`` and ``surprise``.

    ``surprise`` is the log perplexity per character, null without text.

    ``labels`` (``doc_id``, ``quality``, ``toxic``) names the trusted documents
    that the model learns from, ``docs`` has ``doc_id`` and ``text``.
    """
    keyed = docs.select(*dict.fromkeys([*carry, "doc_id", "text"]), F.xxhash64("text").alias("text_key"))
    chunks = with_trusted(staged_by(pack_chunks(keyed), "chunk"), labels)
    shards = int(chunks.agg(F.sum("bytes")).first()[0] or 0) // SHARD_BYTES + 1
    model, parts = count_model(chunks, shards)

    def ask(batches):
        forget_tables()
        for batch in batches:
            for chunk, rows in zip(batch.column("chunk"), batch.column("rows")):
                grams = chunk_grams(rows)
                shard = shard_of(grams, shards)
                for own in np.unique(shard).tolist():
                    yield pa.RecordBatch.from_arrays([pa.array([chunk.as_py()]), pa.array([own], pa.int32()),
                                                      pa.array([pack(grams[shard == own])], pa.binary())],
                                                     ["chunk", "shard", "asked"])

    def answer(model: pa.Table, asked: pa.Table) -> pa.Table:
        nothing = np.zeros(0, np.int64)
        own = [unpack(model.column(i)[0].as_py()) if len(model) else nothing for i in (1, 2, 3)]
        wanted = [unpack(data) for data in asked.column("asked").to_pylist()]
        grams = np.unique(np.concatenate([nothing, *wanted]))
        costs = np.stack([gram_costs(grams, own[0], own[1 + half], *parts[half]) for half in (0, 1)])
        steps = np.minimum(np.round(costs * COST_STEPS), 65535).astype("<u2")
        return pa.table([asked.column("chunk"), asked.column("shard"), pa.array(
            [steps[:, np.searchsorted(grams, some)].tobytes() for some in wanted], pa.binary())], ["chunk", "shard", "costs"])

    answers = model.groupBy("shard").cogroup(chunks.select("chunk", "rows").mapInArrow(
        ask, "chunk long, shard int, asked binary").groupBy("shard")).applyInArrow(
        answer, "chunk long, shard int, costs binary").groupBy("chunk").agg(
        F.collect_list(F.struct("shard", "costs")).alias("answers"))
    names = [*carry, "trusted", "text_key"]

    def score(batches):
        forget_tables()
        for batch in batches:
            for rows, places, answers in zip(batch.column("rows"), *(batch.column(i).to_pylist() for i in (1, 2))):
                grams = chunk_grams(rows)
                shard, costs = shard_of(grams, shards), np.zeros((2, len(grams)), np.uint16)
                for found in answers or ():
                    costs[:, shard == found["shard"]] = np.frombuffer(found["costs"], "<u2").reshape(2, -1)
                known, start = marks(places, sum(part.num_rows for part in chunk_rows(rows))), 0
                for part in chunk_rows(rows):
                    yield surprises(part, known[start:start + part.num_rows], grams, costs)
                    start += part.num_rows

    def surprises(part: pa.RecordBatch, known: np.ndarray, grams: np.ndarray, costs: np.ndarray) -> pa.RecordBatch:
        numbers, lengths = gram_numbers(part.column("text").to_pylist())
        places, distinct = pd.factorize(numbers)
        # Documents of one half are scored by what the other half holds.
        halves = np.repeat(1 - (part.column("text_key").to_numpy() & 1), lengths)
        spent = costs[:, np.searchsorted(grams, distinct)][halves, places] / COST_STEPS
        filled = lengths > 0
        surprise = np.full(len(lengths), np.nan)
        if filled.any():
            surprise[filled] = np.add.reduceat(spent, (np.cumsum(lengths) - lengths)[filled]) / lengths[filled]
        return pa.RecordBatch.from_arrays([*map(part.column, carry), pa.array(known), part.column("text_key"),
                                           pa.array(lengths), pa.array(surprise, mask=~filled)], [*names, "length", "surprise"])

    schema = StructType([keyed.schema[name] for name in carry]).add("trusted", "boolean").add("text_key", "long").add(
        "length", "long").add("surprise", "double")
    return chunks.join(answers.hint("merge"), "chunk", "left").select("rows", "trusted", "answers").mapInArrow(score, schema)


def widened(row: Row) -> list[float]:
    """The outer quantiles of ``distance`` that ``row.texts`` texts suggest; few seldom reach so far themselves."""
    return [end * (1 + 3 / row.texts ** 0.5) for end in row.ends]


def language_limits(known: DataFrame) -> list[tuple]:
    """(language, median, lowest and highest distance) of scored trusted documents; last the general limits.

    Distances are from the median surprise, times a power of the text's length.
    Each language's figures are blended with those of all documents by its
    number of distinct texts.
    """
    known = known.dropDuplicates(["lang", "text_key"])
    median = F.percentile_approx("surprise", 0.5, 10_000).alias("median")
    general = known.agg(median).first().median
    if general is None:
        return [(None, 0.0, float("-inf"), float("inf"))]
    found = known.groupBy("lang").agg(median, F.count("*").alias("texts")).collect()
    texts = {row.lang: row.texts for row in found}

    def blend(lang: str | None, own: float, every: float, weight: int) -> float:
        return (texts[lang] * own + weight * every) / (texts[lang] + weight)

    medians = {row.lang: blend(row.lang, row.median, general, MEDIAN_TEXTS) for row in found}
    centers = small_table(known.sparkSession, list(medians.items()), "of string, center double")
    distances = known.join(F.broadcast(centers), F.col("lang").eqNullSafe(F.col("of"))).select(
        "lang", ((F.col("surprise") - F.col("center")) * F.pow("length", F.lit(LENGTH_POWER))).alias("distance"))
    ends = F.percentile_approx("distance", QUANTILES, 100_000).alias("ends"), F.count("*").alias("texts")
    every = widened(distances.agg(*ends).first())
    limits = [(row.lang, medians[row.lang], *(blend(row.lang, *pair, SPREAD_TEXTS) for pair in zip(widened(row), every)))
              for row in distances.groupBy("lang").agg(*ends).collect()]
    return [*limits, (None, general, *every)]


def judge_quality(docs: DataFrame, labels: DataFrame, carry: Sequence[str] = ("doc_id", "lang")) -> DataFrame:
    """The ``carry`` columns, ``perplexity``, its limits and ``kept`` for every row of ``docs``.

    A document is kept if its perplexity lies from ``min_perplexity`` to
    ``max_perplexity``, which follow from its length and from quantiles of its
    language's trusted documents. Without trusted documents there are no limits.
    Null and empty texts have no perplexity and are not kept. Repeated rows are
    judged alike. ``carry`` must hold ``lang``.
    """
    with few_texts_at_once(docs.sparkSession):
        scored = staged(text_surprise(docs, labels, carry))
    *limits, general = language_limits(scored.where("trusted AND length > 0"))
    table = small_table(docs.sparkSession, limits, "of string, center double, low double, high double")
    judged = scored.join(F.broadcast(table), F.col("lang").eqNullSafe(F.col("of")), "left")
    center, low, high = (F.coalesce(name, F.lit(value)) for name, value in zip(("center", "low", "high"), general[1:]))
    reach = F.pow(F.greatest("length", F.lit(1)), F.lit(LENGTH_POWER))
    low, high = center + low / reach, center + high / reach
    return judged.select(
        *carry, F.exp("surprise").alias("perplexity"), F.exp(low).alias("min_perplexity"),
        F.exp(high).alias("max_perplexity"), F.coalesce(F.col("surprise").between(low, high), F.lit(False)).alias("kept"))
