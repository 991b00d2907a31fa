"""Phrases and their scores against plain counting. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from notecast.llm import collocations
from notecast.llm.collocations import CountAutomaton, Shard, best_phrases, mine_phrases, united

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, max_words, min_count, percent):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    found = set()
    for lang, own in counts.items():
        often = {run: n for run, n in own.items() if len(run) > 1 and n >= min_count}
        for run, n in often.items():
            within = [m for other, m in often.items() if len(other) > len(run) and any(
                other[i:i + len(run)] == run for i in range(len(other)))]
            if any(100 * m >= percent * n for m in within):
                continue
            score, _, left, right = min((1_000_000 * n * n // (own[run[:k]] * own[run[k:]]), k, own[run[:k]], own[run[k:]])
                                        for k in range(1, len(run)))
            found.add((lang, " ".join(run), n, left, right, sizes[lang], score))
    return found


@pytest.fixture(scope="module")
def made():
    rng = random.Random(4)
    words = [*"abcdefg", "É", "New", "york", "x\x1cy"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n"]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(80))) for _ in range(60)]
    rows = [(rng.choice(["en", "en", "de", None]), text) for text in texts]
    return [*rows, rows[0], ("en", None), ("en", ""), ("fr", " .,"), (None, "a b " * 3000)]


@pytest.mark.parametrize("max_words", [2, 3, 5, 20])
def test_phrases_equal_plain_counting(spark, monkeypatch, made, max_words):
    monkeypatch.setattr(collocations, "RANGE_BYTES", 2000)  # several ranges and shards
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    docs = spark.createDataFrame([(*row, 1) for row in made], "lang string, text string, score int").repartition(3)
    found = [tuple(row) for row in mine_phrases(docs, max_words, 3, 60).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(made, max_words, 3, 60)


def test_no_documents_and_ranks(spark):
    nothing = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(nothing).count() == 0
    rows = spark.createDataFrame([("en", "b c", 5, 9), ("en", "a c", 5, 9), ("en", "a b", 7, 9), ("de", "z é", 1, 1)],
                                 "lang string, phrase string, a long, score long")
    assert sorted((r.lang, r.rank, r.phrase) for r in best_phrases(rows, 2).collect()) == [
        ("de", 1, "z é"), ("en", 1, "a b"), ("en", 2, "a c")]


def test_automata_keep_and_add_counts():
    shard = Shard()
    shard.add("en", "the cat sat. the cat sat on the mat " * 200)
    runs, counts, _ = shard.runs(3)
    again, same = CountAutomaton.load(CountAutomaton(runs, counts).dump()).runs()
    assert {(*r, n) for r, n in zip(runs.tolist(), counts.tolist()) for r in [tuple(r)]} == {
        (*r, n) for r, n in zip(again.tolist(), same.tolist()) for r in [tuple(r)]}
    together, sums = united([CountAutomaton(runs[:5], counts[:5]), CountAutomaton(runs, counts)])
    assert np.array_equal(together, runs) and np.array_equal(sums[:5], 2 * counts[:5]) and np.array_equal(sums[5:], counts[5:])
