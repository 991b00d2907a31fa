"""Phrases whose words occur together more often than apart.

Every run of up to ``max_words`` words is counted. A task sorts the runs of its
texts and builds a weighted automaton from them: runs that begin alike share the
states of their beginning, and a state's weight is how often the run that leads
to it occurs. Automata are cut by ranges of runs, each range is united and its
weights are summed in one task, and phrases are then composed with the summed
weights to look up the counts of their parts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecast.llm.batches import small_batches, staged, word_blocks

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase goes if a longer one with it makes up this share of its occurrences.
ABSORBED_PERCENT = 50
SCALE = 1_000_000

# Upper-case letters to lower, marks and line ends to one byte that no text holds, tabs to spaces.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\xff" * 10)
END = b"\xff"

# An automaton is built for this many words at a time, and a range holds the runs of about so many bytes of text.
SHARD_WORDS = 1_500_000
RANGE_BYTES = 6 << 20
# Ranges are cut by the runs of about so many documents. That balances the ranges and changes no result.
BORDER_DOCS, RUNS_PER_DOC = 2000, 64


def words_of(text: str) -> list[bytes]:
    """Lower-case words of a text, with ``END`` between its pieces."""
    return text.encode("utf-8", "surrogatepass").translate(LOWER).replace(END, b" \xff ").split()


def word_symbol(lang: str, word: bytes) -> int:
    """A word of a language as a 64-bit number that is not zero."""
    return int.from_bytes(hashlib.blake2b(lang.encode() + END + word, digest_size=8).digest(), "little") or 1


def row_starts(runs: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    changed = np.ones(len(runs), bool)
    changed[1:] = (runs[1:] != runs[:-1]).any(1)
    return np.flatnonzero(changed)


class CountAutomaton:
    """Runs of symbols with counts, kept as the states of a tree in layers by length.

    ``labels[i]`` has the last symbols of the states after ``i + 1`` symbols,
    ``weights[i]`` their counts (0 where a longer run only passes through), and
    ``children[i]`` how many states of the next layer follow each.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray) -> None:
        """Build from distinct sorted rows, padded with zeros behind.

        A row adds states only beyond what it shares with the row before.
        """
        lengths = (runs != 0).sum(1)
        shared = np.zeros(len(runs), np.int64)
        alike = np.ones(max(len(runs) - 1, 0), bool)
        for column in range(runs.shape[1]):
            alike &= runs[1:, column] == runs[:-1, column]
            shared[1:] += alike
        self.labels, self.weights, self.children = [], [], []
        above = None
        for depth in range(runs.shape[1]):
            new = np.flatnonzero((shared <= depth) & (lengths > depth))
            self.labels.append(runs[new, depth])
            self.weights.append(np.where(lengths[new] == depth + 1, counts[new], 0))
            if above is not None:
                parents = np.searchsorted(above, new, side="right") - 1
                self.children.append(np.bincount(parents, minlength=len(above)))
            above = new

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows and counts it was built from."""
        found, counts, states = [], [], None
        for depth, (labels, weights) in enumerate(zip(self.labels, self.weights)):
            parents = np.zeros((len(labels), 0), np.uint64) if states is None else np.repeat(
                states, self.children[depth - 1], axis=0)
            states = np.column_stack([parents, labels])
            ends = weights > 0
            paths = np.zeros((int(ends.sum()), len(self.labels)), np.uint64)
            paths[:, :depth + 1] = states[ends]
            found.append(paths)
            counts.append(weights[ends])
        return np.concatenate(found), np.concatenate(counts)

    def dump(self) -> bytes:
        """Counts and numbers of children are mostly small and take one byte there."""
        parts = [np.array([len(self.labels), *map(len, self.labels)], np.int64)]
        for values in [*self.weights, *self.children]:
            large = np.flatnonzero(values > 254)
            parts += [np.where(values > 254, 255, values).astype(np.uint8), values[large].astype(np.int64)]
        return b"".join(part.tobytes() for part in [*parts, *self.labels])

    @classmethod
    def load(cls, data: bytes) -> "CountAutomaton":
        self, place = cls.__new__(cls), 0

        def take(kind, size: int) -> np.ndarray:
            nonlocal place
            place += size * np.dtype(kind).itemsize
            return np.frombuffer(data, kind, size, place - size * np.dtype(kind).itemsize)

        depth = int(take(np.int64, 1)[0])
        sizes = take(np.int64, depth).tolist()
        numbers = []
        for size in [*sizes, *sizes[:-1]]:
            values = take(np.uint8, size).astype(np.int64)
            large = np.flatnonzero(values == 255)
            values[large] = take(np.int64, len(large))
            numbers.append(values)
        self.weights, self.children = numbers[:depth], numbers[depth:]
        self.labels = [take(np.uint64, size) for size in sizes]
        return self


def united(automata: Iterable[CountAutomaton]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted runs of all automata with the sums of their counts."""
    found = [automaton.runs() for automaton in automata]
    runs, counts = np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found])
    order = np.lexsort(runs.T[::-1])
    runs = runs[order]
    starts = row_starts(runs)
    return runs[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class Shard:
    """The words of some texts, until their runs are counted."""

    def __init__(self) -> None:
        self.known: dict[str, dict[bytes, int]] = {}  # words by language, numbered from 1; 0 ends a piece
        self.names: list[tuple[str, bytes]] = []
        self.parts: list[np.ndarray] = []
        self.words: dict[str, int] = {}
        self.size = 0

    def number(self, lang: str, word: bytes) -> int:
        self.names.append((lang, word))
        self.known[lang][word] = len(self.names)
        return len(self.names)

    def add(self, lang: str, text: str) -> None:
        if lang not in self.known:
            self.known[lang] = {END: 0}
            self.number(lang, b"")  # the empty word, whose count is that of all words
        known = self.known[lang]
        for block in word_blocks(text):
            words = words_of(block)
            for word in set(words).difference(known):
                self.number(lang, word)
            self.parts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
            self.words[lang] = self.words.get(lang, 0) + int(np.count_nonzero(self.parts[-1]))
            self.size += len(words)
        self.parts.append(np.zeros(1, np.int32))

    def runs(self, max_words: int) -> tuple[np.ndarray, np.ndarray, list[tuple[str, bytes]]]:
        """Distinct sorted runs of up to ``max_words`` words, their counts, and the words in order of their symbols."""
        symbols = np.array([word_symbol(*name) for name in self.names], np.uint64)
        order = np.argsort(symbols)
        place = np.zeros(len(order) + 1, np.int64)
        place[order + 1] = np.arange(1, len(order) + 1)
        ids = place[np.concatenate([*self.parts, np.zeros(max_words, np.int32)])]
        bits = len(order).bit_length()
        symbols, names = np.append(np.uint64(0), symbols[order]), [self.names[i] for i in order]
        every = [(int(place[self.known[lang][b""]]), n) for lang, n in self.words.items() if n]
        rows = []
        if bits * max_words < 64:  # a whole run fits one number
            running, inside = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
            for length in range(max_words):
                word = ids[length:len(ids) - max_words + length]
                inside = inside[:len(word)] & (word > 0)
                running = running[:len(word)] | word << bits * (max_words - 1 - length)
                rows.append(running[inside])
            runs = np.sort(np.concatenate(rows))
            starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.zeros(0, np.int64)
            counts, runs = np.diff(np.append(starts, len(runs))), runs[starts]
            added = np.array(sorted(every), np.int64).reshape(-1, 2)
            keys = added[:, 0] << bits * (max_words - 1)
            at = np.searchsorted(runs, keys)
            runs, counts = np.insert(runs, at, keys), np.insert(counts, at, added[:, 1])
            shifts = np.arange(max_words - 1, -1, -1) * bits
            return symbols[runs[:, None] >> shifts & (1 << bits) - 1], counts, names
        window = np.lib.stride_tricks.sliding_window_view(ids, max_words)
        for length in range(1, max_words + 1):
            some = window[(window[:, :length] > 0).all(1)].copy()
            some[:, length:] = 0
            rows.append(some)
        runs = np.concatenate([*rows, *(np.eye(1, max_words, dtype=np.int64) * word for word, _ in every)])
        weights = np.ones(len(runs), np.int64)
        if every:
            weights[-len(every):] = [n for _, n in every]
        order = np.lexsort(runs.T[::-1])
        runs = runs[order]
        starts = row_starts(runs)
        return symbols[runs[starts]], np.add.reduceat(weights[order], starts) if len(starts) else weights, names


def range_borders(docs: DataFrame, max_words: int) -> list[list[int]]:
    """Runs that part all runs into ranges of like size, so that frequent beginnings are shared out."""
    size = docs.agg(F.count("*").alias("docs"), F.sum(F.octet_length("text")).alias("bytes")).first()
    wanted = (size.bytes or 0) // RANGE_BYTES
    if not wanted:
        return []

    def some_runs(batches):
        for batch in batches:
            found = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = words_of(text or "")
                for at in range(0, len(words), len(words) // RUNS_PER_DOC + 1):
                    run = b" ".join(words[at:at + max_words]).split(END)[0].split()
                    found.append([word_symbol(lang, word) for word in run] + [0] * (max_words - len(run)))
            yield pa.RecordBatch.from_arrays([pa.array([np.array(run, np.uint64).view(np.int64) for run in found],
                                                       pa.list_(pa.int64()))], ["run"])

    sample = docs.sample(min(1.0, BORDER_DOCS / size.docs), seed=1).mapInArrow(some_runs, "run array<long>").toArrow()
    runs = np.unique(sample.column("run").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, max_words), axis=0)
    return runs[np.arange(1, wanted) * len(runs) // wanted].tolist() if len(runs) >= wanted else runs.tolist()


def run_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Runs that occur ``min_count`` times or more: ``run`` (symbols), ``total``, and ``lang`` and ``word`` of single words.

    ``docs`` has ``lang`` and ``text``. The empty word of a language has the
    number of all its words.
    """
    borders = range_borders(docs, max_words)

    def shards(batches):
        shard = Shard()
        for batch in small_batches(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                shard.add(lang, text or "")
            if shard.size >= SHARD_WORDS:
                yield from ranges(*shard.runs(max_words))
                shard = Shard()
        yield from ranges(*shard.runs(max_words))

    def ranges(runs: np.ndarray, counts: np.ndarray, names: list[tuple[str, bytes]]):
        """One row for each range: its automaton, and the words that are runs of their own there."""
        cuts = [bisect_left(range(len(runs)), border, key=lambda i: runs[i].tolist()) for border in borders]
        named = 0
        for part, (start, stop) in enumerate(zip([0, *cuts], [*cuts, len(runs)])):
            if start == stop:
                continue
            single = int(np.count_nonzero(runs[start:stop, 1:].any(1) == 0))
            langs, words = zip(*names[named:named + single]) if single else ((), ())
            named += single
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([CountAutomaton(runs[start:stop], counts[start:stop]).dump()]),
                 pa.array([langs], pa.list_(pa.string())), pa.array([words], pa.list_(pa.binary()))],
                ["part", "automaton", "langs", "words"])

    def unite(batches):
        rows = [row for batch in batches for row in batch.select(["automaton", "langs", "words"]).to_pylist()]
        if not rows:
            return
        names = {}
        automata = [CountAutomaton.load(row["automaton"]) for row in rows]
        runs, counts = united(automata)
        runs, counts = runs[counts >= min_count], counts[counts >= min_count]
        single = runs[:, 1:].any(1) == 0
        wanted = runs[single, 0]
        for automaton, row in zip(automata, rows):
            own = automaton.labels[0][automaton.weights[0] > 0]
            for at in np.flatnonzero(np.isin(own, wanted)).tolist():
                names[int(own[at])] = row["langs"][at], row["words"][at].decode("utf-8", "surrogatepass")
        langs, words = np.full(len(runs), None), np.full(len(runs), None)
        for at in np.flatnonzero(single).tolist():
            langs[at], words[at] = names[int(runs[at, 0])]
        lengths = (runs != 0).sum(1)
        for start in range(0, len(runs), 100_000):
            some = slice(start, start + 100_000)
            offsets = np.append(0, np.cumsum(lengths[some])).astype(np.int32)
            flat = runs[some][runs[some] != 0].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(counts[some], pa.int64()),
                 pa.array(langs[some], pa.string()), pa.array(words[some], pa.string())], ["run", "total", "lang", "word"])

    parts = docs.mapInArrow(shards, "part int, automaton binary, langs array<string>, words array<binary>")
    return staged(parts.repartitionById(len(borders) + 1, "part").mapInArrow(
        unite, "run array<long>, total long, lang string, word string"))


def mine_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur ``min_count`` times or more in their language.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty). Columns:
    ``lang``, ``phrase`` (lower-case words with single spaces), its count ``a``,
    the counts ``l`` and ``r`` of its two parts where they belong together
    least, the number ``n`` of all words of the language, and ``score``, a
    million times ``a * a / (l * r)``, rounded down. Of equally low cuts the
    first counts. A phrase is left out if ``absorbed_percent`` or more of its
    occurrences lie in one longer phrase. Repeated rows count each time.

    Words are compared by 64-bit digests; two of a billion different words share
    one with a chance of about 3 %.
    """
    counts = run_counts(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), max_words, min_count)
    phrases = counts.where(F.size("run") > 1).select("run", "total")
    # Composing phrases with the summed weights: each part asks for the count of the state it leads to.
    asked = phrases.select("run", "total", F.explode(F.sequence(F.lit(1), F.size("run") - 1)).alias("cut")).select(
        "run", "total", "cut", F.explode(F.array(
            F.struct(F.lit(True).alias("first"), F.slice("run", F.lit(1), F.col("cut")).alias("part")),
            F.struct(F.lit(False).alias("first"), F.slice("run", F.col("cut") + 1, F.size("run")).alias("part")))).alias("ask"))
    known = counts.select(F.col("run").alias("part"), F.col("total").alias("found"))
    cuts = asked.select("run", "total", "cut", "ask.*").join(known, "part").groupBy("run", "total", "cut").agg(
        F.max(F.when(F.col("first"), F.col("found"))).alias("l"), F.max(F.when(~F.col("first"), F.col("found"))).alias("r"))
    score = F.expr(f"cast({SCALE} as decimal(7)) * cast(total as decimal(16)) * cast(total as decimal(15))"
                   " div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    weakest = cuts.withColumn("score", score).groupBy("run", "total").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("run") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("run") - size + 1), lambda start: F.slice("run", start, size))))
    longer = phrases.where(F.size("run") > 2).select(F.explode(inner).alias("inner"), "total").groupBy("inner").agg(
        F.max("total").alias("longer"))
    kept = weakest.join(longer, F.col("run") == F.col("inner"), "left").where(
        F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("total"), F.lit(True)))
    words = counts.where("word IS NOT NULL").select(F.col("run")[0].alias("symbol"), "lang", "word")
    spelled = kept.select("run", "total", "weakest", F.posexplode("run").alias("place", "symbol")).join(words, "symbol").groupBy(
        "run", "total", "weakest", "lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    sizes = counts.where("word = ''").select("lang", F.col("total").alias("n"))
    return spelled.join(F.broadcast(sizes), "lang").select(  # one row for each language
        "lang", F.array_join("words.word", " ").alias("phrase"), F.col("total").alias("a"), "weakest.l", "weakest.r", "n",
        "weakest.score")


def best_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's ``most`` phrases of the highest score, with their ``rank``; ties go to frequent ones, then by bytes."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
