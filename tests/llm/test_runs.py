"""Runs against a search that tries every period."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from dispensary.llm.runs import find_runs, runs_of, strongest


def plain_runs(words, least_words=24, least_periods=3):
    """Every stretch that repeats with some period and cannot go on, under its smallest period."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least_words, least_periods * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def text_with_runs(rng, letters):
    words = []
    for _ in range(rng.randrange(1, 6)):
        piece = [rng.randrange(letters) for _ in range(rng.randrange(1, 20))]
        times = rng.choice((1, 1, 2, 3, 4, 9))
        words += (piece * times)[: len(piece) * times - rng.randrange(len(piece))]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(3)
    total = 0
    for i in range(1500):
        words, least = text_with_runs(rng, rng.choice((1, 2, 3, 50))), rng.choice((4, 9, 24))
        periods = rng.choice((2, 3, 3, 4))
        expected = plain_runs(words, least, periods)
        assert runs_of(np.array(words, np.int64), least, periods) == expected, (words, least, periods)
        total += len(expected)
    assert total > 1000


def test_texts_keep_the_first_period(spark, odd_docs, no_docs):
    rng = random.Random(4)
    made = spark.createDataFrame(
        [(i + 1000, " ".join(f"é{w}" for w in text_with_runs(rng, 30)), "en", "s", 1, 2) for i in range(300)], odd_docs.schema
    )
    docs = odd_docs.union(made)
    expected = []
    for row in docs.collect():
        words = (row.text or "").split()
        runs = plain_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((str(row.doc_id), len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone), best))
    got = find_runs(docs).withColumn("best", strongest(F.col("runs"))).collect()
    got = [(str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.text, r.best and tuple(r.best)) for r in got]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(len(r[2]) for r in got) > 50
    assert find_runs(no_docs).count() == 0


def test_long_texts_take_little_time():
    """A million equal words, and a line that returns after a different word each time."""
    start = time.perf_counter()
    assert runs_of(np.zeros(1_000_000, np.int64)) == [(0, 1_000_000, 1)]
    line = np.tile(np.arange(30), 20_000).reshape(20_000, 30)
    line[:, 0] = np.arange(100, 20_100)
    assert runs_of(line.ravel()) == []
    assert time.perf_counter() - start < 60
