"""Packing tokenised examples into training sequences of fixed length.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens (those after an example's prompt). Each open sequence takes
the waiting piece whose demands point most nearly in the direction of the room
it has left, the dot-product rule of vector bin packing. Where no whole piece
fits, one is cut to fill the sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dispensary.llm.common import documents, whole_text

TOKENIZER = "word_bpe_49k.json"
END = np.array([1], dtype="<u4").tobytes()

# A sequence shorter than the limit has a power of two as its length, this one at least.
SHORTEST = 64

# What a task holds at a time: examples, tokens, and words with their ids.
_EXAMPLES, _TOKENS, _WORDS = 2_000, 2_000_000, 400_000


# Byte-level tokenizers write each byte as one printable character: bytes without one of their own follow from 256 on.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Example(NamedTuple):
    doc_id: int | None
    ids: bytes
    prompt: int

    def loss(self, start: int, end: int) -> int:
        return max(0, end - max(start, self.prompt))

    def reach(self, start: int, tokens: int, loss: int) -> int:
        """Where a piece from ``start`` ends that has at most so many tokens and loss-bearing ones."""
        return min(start + tokens, max(start, self.prompt) + loss, len(self.ids) // 4)


class Piece(NamedTuple):
    example: Example
    start: int
    end: int


def _stays_letter(character: str) -> bool:
    """Whether lower case and normal form leave a letter; some become a letter and a mark, which goes with punctuation."""
    return normalize("NFC", character.lower()).isalpha()


class _Words:
    """The ids of each word as little-endian 32-bit numbers.

    The tokenizer drops white space and joins nothing across it, so a text's
    ids are those of its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model  # every access to this property makes a new object
        self.coded = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}

    def _of(self, word: bytes) -> bytes:
        out = self.known.get(word)
        if out is None:
            out = self._encode(word)
            self.known[word] = out
        return out

    def _encode(self, word: bytes) -> bytes:
        """The tokenizer ignores letter case and parts punctuation from letters, so many words share the work."""
        if b"<|" not in word:
            lower = word.lower()
            text = lower.decode("utf-8", "replace")
            if text[-1:] in (".", ",") and _stays_letter(text[-2:-1]):
                return self._of(lower[:-1]) + self._of(lower[-1:])
            if lower != word:
                return self._of(lower)
            if text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
                letters = text if text.isascii() else word.decode("latin-1").translate(_BYTE_LETTERS)
                return b"".join([self.coded[t.id] for t in self.model.tokenize(letters)])
        ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return b"".join([self.coded[i] for i in ids])

    def ids(self, text: str | None) -> bytes:
        if len(self.known) >= _WORDS:
            self.known.clear()
        words = (text or "").encode("utf-8", "replace").split()
        found = list(map(self.known.get, words))
        if None in found:
            found = [self._of(word) if ids is None else ids for word, ids in zip(words, found)]
        return b"".join(found)


@cache
def _words(path: str) -> _Words:
    """One for each worker process."""
    return _Words(path)


def _sequences(waiting: list[Piece], limits: Limits, last: bool) -> Iterator[list[Piece]]:
    """Fill sequences from ``waiting``, which keeps what is left over.

    Unless ``last``, stops when the rest would not fill a sequence.
    """
    size = np.array(limits, dtype=float)
    demand = np.array([(p.end - p.start, 1, p.example.loss(p.start, p.end)) for p in waiting]).reshape(-1, 3)
    total = int(demand[:, 0].sum())
    while total >= limits.tokens or last and total:
        room = limits.tokens if total >= limits.tokens else max(SHORTEST, 1 << total.bit_length() - 1)
        left, pieces = np.array([min(room, limits.tokens), *limits[1:]]), []
        while left.all() and total:
            fits = (demand <= left).all(axis=1) & (demand[:, 0] > 0)
            if fits.any():
                i = int(np.where(fits, demand @ (left / size**2), -1).argmax())
                piece = waiting[i]
            else:
                i = int(demand[:, 0].argmax())
                example, start, _ = waiting[i]
                piece = Piece(example, start, example.reach(start, int(left[0]), int(left[2])))
            took = np.array([piece.end - piece.start, 1, piece.example.loss(piece.start, piece.end)])
            waiting[i] = rest = waiting[i]._replace(start=piece.end)
            demand[i] = (rest.end - rest.start, 1, rest.example.loss(rest.start, rest.end))
            left, total = left - took, total - int(took[0])
            pieces.append(piece)
        yield pieces
        if 2 * (alive := demand[:, 0] > 0).sum() < len(waiting):
            waiting[:] = [p for p in waiting if p.end > p.start]
            demand = demand[alive]
    waiting[:] = [p for p in waiting if p.end > p.start]


def pack(examples: Iterator[Example], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences, each a list of pieces; every id of every example is in exactly one piece."""
    waiting: list[Piece] = []
    held = 0
    for example in examples:
        start, size = 0, len(example.ids) // 4
        while (end := example.reach(start, limits.tokens, limits.loss_tokens)) < size:
            yield [Piece(example, start, end)]
            start = end
        waiting.append(Piece(example, start, size))
        held += size
        if len(waiting) >= _EXAMPLES or held >= _TOKENS:
            yield from _sequences(waiting, limits, last=False)
            held = 0
    yield from _sequences(waiting, limits, last=True)


def pack_examples(
    docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt: str | None = None
) -> DataFrame:
    """The pieces of all examples, each with its place in a sequence.

    ``tokenizer`` is the path of a tokenizer file that every machine has. An
    example is the ids of its text and an end mark. ``prompt`` names a column
    whose text comes first and bears no loss. Texts may be null or empty: such
    an example is its end mark. Every input row is an example of its own,
    repeated rows too; an empty table gives no pieces.

    Returns doc_id, start (ids of the example before the piece), length,
    loss_tokens, ids (little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset. The last sequences of a task, which cannot be
    filled, have powers of two as their lengths. Each task packs the rows that
    it reads, so nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer)

        def examples() -> Iterator[Example]:
            for batch in batches:
                for doc_id, before, text in zip(*batch.columns):  # one text at a time becomes a Python string
                    start = words.ids(before.as_py())
                    yield Example(doc_id.as_py(), start + words.ids(text.as_py()) + END, len(start) // 4)

        rows: list[tuple] = []
        first = TaskContext.get().partitionId() << 40
        for number, pieces in enumerate(pack(examples(), limits), first):
            offset = 0
            for example, start, end in pieces:
                ids = example.ids[4 * start : 4 * end]
                tokens = len(example.ids) // 4
                rows.append((example.doc_id, start, end - start, example.loss(start, end), ids, tokens, number, offset))
                offset += end - start
            if len(rows) >= _EXAMPLES:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    before = docs[prompt].cast("string") if prompt else F.lit(None).cast("string")
    columns = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), before.alias("before"), whole_text(docs).alias("text"))
    return columns.mapInArrow(run, ", ".join(f"{f.name} {'binary' if f.name == 'ids' else 'long'}" for f in _SCHEMA))


_SCHEMA = pa.schema(
    [
        (name, pa.binary() if name == "ids" else pa.int64())
        for name in ("doc_id", "start", "length", "loss_tokens", "ids", "doc_tokens", "sequence_id", "offset")
    ]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(_SCHEMA)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_examples(documents(spark, root), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
