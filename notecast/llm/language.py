"""Language identification with string kernels.

Two texts are alike when they share many character n-grams: the blended-
spectrum presence kernel counts the distinct n-grams of one to four characters
that both contain, scaled by the size of each set. Kernel ridge regression with
one output per language is fitted on a bounded sample, through the kernel's
values at a few landmark texts (Nyström approximation). Texts are scored in
windows of equal size, many at once, by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notecast.llm.batches import with_results

UNDETERMINED = "und"
WINDOW = 2048  # characters scored together
GRAMS = (1, 2, 3, 4)
BINS = 8192  # n-grams are numbered by a hash of this range
FLUSH = 256  # windows in one matrix product
SAMPLE_PER_LANGUAGE = 250
LANDMARKS_PER_LANGUAGE = 50
RIDGE = 1e-2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_codes(text: str) -> np.ndarray:
    """Code points in lower case, with a space for each run of other characters; empty without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return codes[:0]
    keep = letter | np.append(True, letter[:-1])
    return np.where(letter, codes, 32)[keep]


def presence(windows: list[np.ndarray]) -> np.ndarray:
    """One row per window: which n-gram bins occur, scaled to length one."""
    found = np.zeros((len(windows), BINS), np.float32)
    codes = np.concatenate(windows).astype(np.uint32)
    row = np.repeat(np.arange(len(windows), dtype=np.int64) * BINS, [len(w) for w in windows])
    gram = np.zeros(len(codes), np.uint32)
    for size in range(1, max(GRAMS) + 1):
        gram = gram[:len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:]
        whole = row[:len(gram)] == row[size - 1:]
        bins = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BINS.bit_length() + 1)
        found.ravel()[(row[:len(gram)] + bins)[whole]] = 1
    return found / np.sqrt(found.sum(1, keepdims=True))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # bins x landmarks
    weights: np.ndarray  # landmarks x languages

    def scores(self, windows: list[np.ndarray]) -> np.ndarray:
        return presence(windows) @ self.landmarks @ self.weights


def fit_languages(samples: Iterable[tuple[str, str]], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE
                  ) -> LanguageModel:
    """Fit on (language, text) pairs; texts without a letter are left out."""
    known = [(lang, codes) for lang, text in samples if len(codes := letter_codes(text))]
    languages = sorted({lang for lang, _ in known})
    if not languages:
        return LanguageModel([], np.zeros((BINS, 0), np.float32), np.zeros((0, 0), np.float32))
    rows = presence([codes for _, codes in known])
    own = np.array([languages.index(lang) for lang, _ in known])
    chosen = np.concatenate([np.flatnonzero(own == k)[:landmarks_per_language] for k in range(len(languages))])
    landmarks = rows[chosen].T
    kernel = (rows @ landmarks).astype(np.float64)
    among = kernel[chosen]
    targets = np.where(own[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Every language weighs the same, however many samples it has.
    weight = (1 / np.bincount(own))[own][:, None]
    left = kernel.T @ (weight * kernel) + RIDGE * among + 1e-8 * np.eye(len(chosen))
    weights = np.linalg.solve(left, kernel.T @ (weight * targets))
    return LanguageModel(languages, np.ascontiguousarray(landmarks), weights.astype(np.float32))


def language_samples(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, str]]:
    """At most ``per_language`` labelled excerpts of each language, chosen by a hash.

    An excerpt is one window from anywhere in its text, so the sample's size is
    bounded by the number of languages alone.
    """
    order = F.xxhash64("doc_id", "text")
    start = F.lit(1) + F.pmod(order, F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1).cast("int")
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", F.substring("text", start, F.lit(WINDOW)).alias("excerpt"), order.alias("order"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    rows = labelled.withColumn("place", place).where(F.col("place") <= per_language).collect()
    return [(row.lang, row.excerpt) for row in sorted(rows, key=lambda r: (r.lang, r.order, r.excerpt))]


def identify_languages(docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``.

    All windows of a text count alike. Texts that are null or have no letter
    get ``und`` and score 0, as does every text when no language was learned.
    Ties go to the first language in alphabetical order. Only ``text`` decides.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        fitted = shared.value
        names = np.array([*fitted.languages, UNDETERMINED], dtype=object)
        total = np.zeros((batch.num_rows, len(fitted.languages)))
        count = np.zeros((batch.num_rows, 1))
        windows: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> None:
            if windows:
                np.add.at(total, owners, fitted.scores(windows))
                np.add.at(count, owners, 1)
                windows.clear()
                owners.clear()

        for row, text in enumerate(batch.column("text").to_pylist() if fitted.languages else []):
            codes = letter_codes(text or "")
            for start in range(0, len(codes), WINDOW):
                windows.append(codes[start:start + WINDOW])
                owners.append(row)
                if len(windows) == FLUSH:
                    flush()
        flush()
        known = count[:, 0] > 0
        best = np.full(batch.num_rows, len(fitted.languages))
        sure = np.zeros(batch.num_rows)
        if known.any():
            mean = total[known] / count[known]
            best[known] = mean.argmax(1)
            sure[known] = np.clip((mean.max(1) + 1) / 2, 0, 1)
        return [pa.array(names[best], pa.string()), pa.array(sure)]

    return with_results(docs, score, "lang_pred string, score double", carry)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
