"""Tokenizers that segment every distinct word once.

A text is cut where no token can span the border, each distinct chunk is
segmented once per worker process, and the ids are joined back by position.
The result is the tokenizer's own, for a fraction of its work. A table beyond
``MAX_CHUNKS`` entries forgets all but the ``KEPT_CHUNKS`` that it met first,
among them the frequent ones. That bounds its memory and changes no result.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from functools import lru_cache
from itertools import islice

import numpy as np

from notecast.llm.batches import return_free_memory, word_blocks

MAX_CHUNKS = 600_000
KEPT_CHUNKS = 400_000
MARK = "▁"
# White space in the Unicode sense, which is what tokenizer patterns mean by \s.
SPACE = "\t\n\v\f\r \x85\xa0  -     　"


class ChunkTable(dict):
    """Chunk -> its ids as packed 32-bit integers; subclasses cut texts and segment chunks."""

    def chunks(self, text: str) -> list[str]:
        raise NotImplementedError

    def segment(self, chunks: list[str]) -> None:
        """Add the ids of each chunk to the table."""
        raise NotImplementedError

    def ids(self, text: str) -> np.ndarray:
        parts = []
        for block in word_blocks(text):
            chunks = self.chunks(block)
            if len(self) > MAX_CHUNKS:
                # Chunks deleted one by one would leave their places taken, and the table would double.
                kept = dict(islice(self.items(), KEPT_CHUNKS))
                self.clear()
                self.update(kept)
            found = list(map(self.get, chunks))
            if None in found:
                missing = [i for i, ids in enumerate(found) if ids is None]
                self.segment(list({chunks[i] for i in missing}))
                for i in missing:
                    found[i] = self[chunks[i]]
            parts += found
        return np.frombuffer(b"".join(parts), np.int32)


def packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class PieceTable(ChunkTable):
    """A sentencepiece model. White space is a marker that starts a word's first piece."""

    MARKED = re.compile(" *[^ ]+| +")

    def __init__(self, model: bytes) -> None:
        super().__init__()
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.by_word = (
            rules.name == "identity" and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
            and not any(MARK in p.piece.lstrip(MARK) for p in spec.pieces))
        self.mark = packed([self.model.piece_to_id(MARK)])

    def ids(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if not self.by_word:  # a piece may cross a marker: only the whole text will do
            return np.array(self.model.encode(text), np.int32)
        return super().ids(" " + text.replace(MARK, " "))

    def chunks(self, text: str) -> list[str]:
        return self.MARKED.findall(text)

    def segment(self, chunks: list[str]) -> None:
        # The model itself puts one marker before what it is given.
        for chunk, ids in zip(chunks, self.model.encode([c[1:] for c in chunks], num_threads=1)):
            self[chunk] = packed(ids) if len(chunk) > 1 else self.mark

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


class WordTable(ChunkTable):
    """A ``tokenizers`` model that lower-cases and drops white space between words.

    The tokenizer spends most of its time on composing and lower-casing
    characters. Lower-case words of characters below U+0300, where combining
    marks begin, come out of that step as they went in, so they skip it.
    """

    COMPOSED = re.compile("[\u0300-\U0010ffff]|<[|]")

    def __init__(self, model: bytes) -> None:
        super().__init__()
        import tokenizers

        self.model = tokenizers.Tokenizer.from_str(model.decode())
        special = sorted(self.model.get_added_tokens_decoder().items())
        self.border_id, self.border = special[0][0], special[0][1].content
        # The same vocabulary in memory, without the normalizer.
        self.plain = tokenizers.Tokenizer(self.model.model)
        self.plain.pre_tokenizer = self.model.pre_tokenizer
        self.plain.add_special_tokens([token for _, token in special])

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, add_special_tokens=False).ids

    def chunks(self, text: str) -> list[str]:
        lower = text.lower()
        if not self.COMPOSED.search(lower):
            text = lower
        return text.replace("\n", " ").split(" ")

    def segment(self, chunks: list[str]) -> None:
        # A comma or full stop after a plain letter or digit is a word of its own.
        ended = [c for c in chunks if len(c) > 1 and c[-1] in ".," and c[-2].isalnum() and c[-2] < "\u0100"]
        words = [c for c in {c[:-1] for c in ended}.union(chunks, ".,").difference(ended) if c not in self]
        plain = [c for c in words if c == c.lower() and not self.COMPOSED.search(c)]
        for chunk in set(words).difference(plain):
            self[chunk] = packed(self.encode(chunk))
        if plain:  # one call for all: a special token, which no word holds, parts them
            ids = np.array(self.plain.encode(self.border.join(plain), add_special_tokens=False).ids, np.int32)
            at = np.flatnonzero(ids == self.border_id).tolist()
            for chunk, start, stop in zip(plain, [-1, *at], [*at, len(ids)]):
                self[chunk] = ids[start + 1:stop].tobytes()
        for chunk in ended:
            self[chunk] = self[chunk[:-1]] + self[chunk[-1]]


class ByteTable(ChunkTable):
    """A byte-level BPE given as a tiktoken rank file; words keep the space before them."""

    CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
    PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, model: bytes) -> None:
        super().__init__()
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, model.splitlines())}
        self.model = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.free_id = len(ranks)

    def chunks(self, text: str) -> list[str]:
        return self.CHUNK.findall(text)

    def segment(self, chunks: list[str]) -> None:
        for chunk in chunks:
            self[chunk] = packed(self.model.encode_ordinary(chunk))


@lru_cache(maxsize=2)
def _table(kind: type[ChunkTable], digest: bytes, model: "Model") -> ChunkTable:
    return kind(model.content)


def forget_tables() -> None:
    """Drop the tables that earlier jobs left in this process, for work that needs the memory itself."""
    _table.cache_clear()
    return_free_memory()


class Model:
    """A tokenizer file's content; workers build its table once and keep it between tasks."""

    def __init__(self, kind: type[ChunkTable], path: str) -> None:
        with open(path, "rb") as file:
            self.content = file.read()
        self.kind, self.digest = kind, hashlib.sha256(self.content).digest()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Model) and (self.kind, self.digest) == (other.kind, other.digest)

    def __hash__(self) -> int:
        return hash(self.digest)

    def table(self) -> ChunkTable:
        return _table(self.kind, self.digest, self)
