"""Removing passages that an earlier document has already.

Every window of 13 consecutive words gets a name, so that equal windows have
equal names everywhere: words are named first, then in rounds pairs of equal
names' neighbours, which doubles the length a name stands for, and a window is
put together from the names of 8, 4 and 1 words. Names are 64-bit hashes; no
table of names is needed, and a chance collision among a trillion windows costs
a few thousand of them 13 words at most.

Windows meet by name. A task first combines its own documents, so a passage
that a third of all documents share is sent on once per task and not once per
document. What a bucket of windows finds goes to the texts in one row for each
group of documents, so the number of rows does not follow the number of
(document, bucket) pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import documents, whole_text

WINDOW = 13

_BUCKET_CHARS = 16_000_000  # text whose windows meet in one task
_GROUPS = 64  # groups of documents for each bucket; a task holds what was found for one group at a time
_BATCH_WORDS = 2_000_000

# Odd 64-bit multipliers of the pair hash.
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _LEFT ^ (right + _LEFT) * _RIGHT
    return (mixed ^ (mixed >> np.uint64(31))) * _LEFT


def window_names(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The name of the window that starts at each word, and its meeting place; none starts in the last twelve.

    The meeting place is the smallest name of four words within the window.
    Equal windows have the same one, and so have most neighbours, which keeps
    a passage together.
    """
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    two = _pair(one[:-1], one[1:])
    four = _pair(two[:-2], two[2:])
    eight = _pair(four[:-4], four[4:])
    smallest = np.lib.stride_tricks.sliding_window_view(four, WINDOW - 3).min(axis=1)
    return _pair(_pair(eight[:-5], four[8:-1]), one[12:]), _pair(smallest, smallest)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").split()  # splits at the six white-space characters of the word rule


def _rows(bucket: np.ndarray, settled: bool, docs: np.ndarray, names: np.ndarray) -> Iterator[tuple]:
    """One row per bucket with the documents, how many names each has there, and the names."""
    order = np.lexsort((docs, bucket))
    bucket, docs, names = bucket[order], docs[order], names[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for a, b in zip(edges, edges[1:]):
        ids, counts = np.unique(docs[a:b], return_counts=True)
        yield int(bucket[a]), settled, ids.tobytes(), counts.astype("<u4").tobytes(), names[a:b].tobytes()


def _first(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (name, document) pairs by name, and whether a smaller document has the name too."""
    order = np.lexsort((docs, names))
    names, docs = names[order], docs[order]
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    distinct = new.copy()
    distinct[1:] |= docs[1:] != docs[:-1]
    return order[distinct], ~new[distinct]


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
    counts = np.frombuffer(b"".join(rows["counts"]), "<u4")
    return np.repeat(ids, counts), np.frombuffer(b"".join(rows["names"]), np.uint64)


def _combined(texts: DataFrame, buckets: int) -> DataFrame:
    """The windows of all documents by bucket of their meeting place, each task's repeats settled."""

    def settle(held: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        docs = np.repeat(np.array([i for i, _, _ in held], np.int64), [len(n) for _, n, _ in held])
        names, places = (np.concatenate([h[k] for h in held]) for k in (1, 2))
        index, repeated = _first(names, docs)
        names, docs = names[index], docs[index]
        home = (places[index] % np.uint64(buckets)).astype(np.int64)
        spread = (docs % buckets).astype(np.int64)
        rows = [*_rows(home[~repeated], False, docs[~repeated], names[~repeated])]
        rows += _rows(spread[repeated], True, docs[repeated], names[repeated])
        return pd.DataFrame(rows, columns=["bucket", "settled", "ids", "counts", "names"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                held.append((doc_id, *window_names(_words(text))))
                size += len(held[-1][1])
                if size >= _BATCH_WORDS:
                    yield settle(held)
                    held, size = [], 0
        if held:
            yield settle(held)

    return texts.where("doc_id IS NOT NULL").mapInPandas(
        run, "bucket long, settled boolean, ids binary, counts binary, names binary"
    )


def _repeated(rows: pd.DataFrame, groups: int) -> pd.DataFrame:
    """The windows in one bucket that a smaller document has too: a row per group of documents, as in :func:`_rows`."""
    docs, names = _unpacked(rows[~rows["settled"]])
    index, repeated = _first(names, docs)
    known, known_names = _unpacked(rows[rows["settled"]])
    docs = np.concatenate([docs[index][repeated], known])
    names = np.concatenate([names[index][repeated], known_names])
    found = [(home, ids, counts, held) for home, _, ids, counts, held in _rows(docs % groups, True, docs, names)]
    return pd.DataFrame(found, columns=["home", "ids", "counts", "names"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per document, without the passages that earlier ones have.

    A word goes if a window of 13 words that covers it also stands in a
    document with a smaller doc_id; windows are compared as they are in the
    input. The remaining words are joined by single spaces. Null texts have no
    words. Rows without a doc_id stay whole and rows of the same doc_id are not
    compared with each other. One row per input row.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), whole_text(docs).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + chars // _BUCKET_CHARS
    groups = buckets * _GROUPS
    found = _combined(texts, buckets).groupBy("bucket").applyInPandas(
        lambda rows: _repeated(rows, groups), "home long, ids binary, counts binary, names binary"
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, gone = None, defaultdict(list)
        for batch in batches:
            numbers = batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None)
            out = []
            for home, doc_id, text, ids, counts, names in zip(batch["home"], numbers, *(batch[c] for c in ("text", "ids", "counts", "names"))):
                if home != current:
                    current, gone = home, defaultdict(list)
                if text is None:
                    ends = np.cumsum(np.frombuffer(counts, "<u4"))[:-1]
                    for i, held in zip(np.frombuffer(ids, np.int64).tolist(), np.split(np.frombuffer(names, np.uint64), ends)):
                        gone[i].append(held)
                    continue
                words = _words(text)
                removed = np.zeros(len(words) + 1, np.int64)
                if doc_id in gone:
                    hits = np.flatnonzero(np.isin(window_names(words)[0], np.concatenate(gone[doc_id])))
                    np.add.at(removed, hits, 1)
                    np.add.at(removed, hits + WINDOW, -1)
                covered = np.cumsum(removed)[:-1] > 0
                kept = [w for w, c in zip(words, covered.tolist()) if not c] if covered.any() else words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = pd.DataFrame(out, columns=["n_words", "n_removed", "text"])
            columns.insert(0, "doc_id", numbers[batch["text"].notna()])
            yield columns

    # Texts without a doc_id have no repeats to meet and are spread by what they say.
    home = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(groups))
    met = found.withColumn("doc_id", F.lit(0).cast("long")).unionByName(texts.withColumn("home", home), allowMissingColumns=True)
    met = met.repartition("home").sortWithinPartitions("home", F.col("text").isNotNull())
    return met.select("home", "doc_id", "text", "ids", "counts", "names").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all stored documents, as a checksum of each text."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
