"""Stretches of text that repeat one passage over and over, and texts without the repeats.

A run is a stretch of words with a smallest period, at least three periods long,
that no neighbouring word continues. Its first word and the one a period later
start the same words up to the end of the run, but differ in the word before and
in the word after: a maximal pair. So the runs of a text are read off its sorted
suffixes: intervals of suffixes with a common beginning are merged from the
longest beginning down, each holding its places in order, and only neighbouring
places with different words on their left, no further apart than half the common
beginning, can be a run.

Texts are taken in batches. Most texts repeat no passage of sixteen words, which
one pass over hashed windows tells; only the others are sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import whole_text

LEAST_WORDS, LEAST_PERIODS = 24, 3

_BATCH_WORDS = 500_000
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def _repeats(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """The numbers of the texts in which some ``size`` words, a power of two, stand twice (by hash: perhaps a few more)."""
    names = words.astype(np.uint64) * _ODD[0]
    width = 1
    while width < size and len(names) > width:
        names = (names[:-width] ^ (names[:-width] >> np.uint64(31))) * _ODD[1] + names[width:]
        width *= 2
    names = (names ^ (names >> np.uint64(32))) * _ODD[0] + text[: len(names)].astype(np.uint64)
    order = np.argsort(names)
    twice = np.flatnonzero(names[order][1:] == names[order][:-1])
    return np.unique(text[order[twice]])


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``words`` by what follows them, and how many words each shares with the one before it.

    The last word must occur only once.
    """
    ranks = [np.unique(words, return_inverse=True)[1]]
    width, order = 1, None
    while order is None or ranks[-1].max() < len(words) - 1:
        after = np.zeros(len(words), np.int64)
        after[:-width] = ranks[-1][width:] + 1
        key = ranks[-1] * (len(words) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        ranks.append(np.empty_like(new))
        ranks[-1][order] = new
        width *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(words), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(left, right) < len(words)
        same = np.flatnonzero(inside)[ranks[level][left[inside]] == ranks[level][right[inside]]]
        shared[same + 1] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    return order, shared


def runs_of(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, by start and period.

    ``words`` holds a number per word. Texts that end with a number of their own can be searched together.
    """
    if len(words) < 2:
        return []
    words = np.append(words, words.max() + 1)
    order, shared = _sorted_suffixes(words)
    before = [-1, *words.tolist()]  # the word to the left of each place
    found: dict[tuple[int, int], int] = {}

    # A run shares all but one period with itself a period later.
    least = -(-least_words * (least_periods - 1) // least_periods)
    ranks = np.flatnonzero(shared >= max(1, least))
    ranks = ranks[np.argsort(-shared[ranks], kind="stable")]
    places: dict[int, list[int]] = {}  # of each interval, by its first rank and by its last
    ends: dict[int, int] = {}
    for rank, common in zip(ranks.tolist(), shared[ranks].tolist()):
        # The interval that ends before this rank meets the one that starts at it.
        low, high = ends.pop(rank - 1, rank - 1), rank
        left = places.pop(low, None) or [int(order[rank - 1])]
        right = places.pop(high, None) or [int(order[rank])]
        last = high + len(right) - 1
        if len(left) < len(right):
            left, right = right, left
        reach = common // (least_periods - 1)
        fresh = []
        for place in right:
            at = bisect_left(left, place)
            for other in left[max(0, at - 1) : at + 1]:
                start, period = (place, other - place) if place < other else (other, place - other)
                if period <= reach and period + common >= least_words and before[start] != before[start + period]:
                    key = start, period + common
                    found[key] = min(found.get(key, period), period)
            fresh.append(at)
        for at, place in zip(reversed(fresh), reversed(right)):
            left.insert(at, place)
        places[low] = left
        ends[last] = low
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with only the first period of each run."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]
    return b" ".join(words)


def _searched(texts: list[list[bytes]], least_words: int, least_periods: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    lengths = np.array([len(words) + 1 for words in texts])
    flat = np.empty(lengths.sum(), np.int64)
    ends = np.cumsum(lengths)
    for words, end in zip(texts, ends.tolist()):
        flat[end - len(words) - 1 : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    flat[ends - 1] = len(numbers) + np.arange(len(texts))  # an end of its own for each text

    least = max(1, -(-least_words * (least_periods - 1) // least_periods))
    window = 1 << (least.bit_length() - 1)
    some = _repeats(flat, np.repeat(np.arange(len(texts)), lengths), window)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if len(some):
        joined = np.concatenate([flat[ends[i] - lengths[i] : ends[i]] for i in some])
        firsts = np.cumsum(lengths[some]) - lengths[some]
        for start, length, period in runs_of(joined, least_words, least_periods):
            at = int(np.searchsorted(firsts, start, side="right")) - 1
            runs[some[at]].append((start - int(firsts[at]), length, period))
    return runs


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """(doc_id, n_words, runs, text) per document.

    ``runs`` lists start (word number from 0), length and period of every run
    of at least ``least_words`` words and ``least_periods`` (two or more)
    periods, by start and then period. ``text`` has the words that are left
    when every run keeps its first period only, joined by single spaces. Null
    and empty texts have no words and no runs. One row per input row, whatever
    its doc_id; an empty table gives an empty result.
    """

    def answer(held: list[tuple[int | None, list[bytes]]]) -> pa.RecordBatch:
        runs = _searched([words for _, words in held], least_words, least_periods)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([doc_id for doc_id, _ in held], pa.int64()),
                pa.array([len(words) for _, words in held], pa.int64()),
                pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs], pa.list_(_RUN)),
                pa.array([_collapsed(words, found).decode() for (_, words), found in zip(held, runs)], pa.string()),
            ],
            ["doc_id", "n_words", "runs", "text"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                held.append((doc_id.as_py(), text.as_py().encode("utf-8", "replace").split()))
                size += len(held[-1][1])
                if size >= _BATCH_WORDS or len(held) >= 10_000:
                    yield answer(held)
                    held, size = [], 0
        if held:
            yield answer(held)

    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), whole_text(docs).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, the first of equals; null if there is none."""

    def longer(best: Column, run: Column) -> Column:
        return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)

    return F.when(F.size(runs) > 0, F.reduce(runs, runs[0], longer))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, its strongest run, and checksums of all runs and of the remaining text.

    ``exponent_milli`` is the number of periods in thousandths, rounded down.
    Documents without runs have nulls for the strongest one and the checksum of
    an empty list.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).select("*", strongest(F.col("runs")).alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
