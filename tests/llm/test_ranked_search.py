"""Ranked search against SQL over the same rows, and the share of documents that it reads."""

from __future__ import annotations

import os

import duckdb
import numpy as np

from dispensary.llm import ranked_search
from dispensary.llm.ranked_search import RANKED_PASSAGES_SQL, Shard, blocks_of_similar, ranked_documents


def by_sql(docs, queries):
    con = duckdb.connect()
    con.register("documents", docs.toPandas().dropna(subset=["doc_id"]).astype({"doc_id": "int64"}))
    con.register("benchmark", queries.toPandas())
    return sorted(con.sql(RANKED_PASSAGES_SQL).fetchall())


def test_stored_passages(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    got = sorted(map(tuple, ranked_documents(docs, items).collect()))
    assert got == by_sql(docs, items)
    assert len(got) > 300


def test_odd_rows_and_blocks_of_queries(spark, odd_docs, no_docs, monkeypatch):
    """Ties, repeated words, other scripts, empty texts, and queries that need several passes."""
    docs = odd_docs.select("doc_id", "text").distinct().where("doc_id <> 99 OR text IS NOT NULL")
    asked = [(1, "One, two; one!"), (2, None), (3, "CAFÉ café naïve"), (4, "word z a b c p y"), (5, "absent"), (6, "...")]
    queries = spark.createDataFrame(asked + asked[:1], "item_id long, text string")
    expected = by_sql(docs, queries.distinct())
    assert sorted(map(tuple, ranked_documents(docs, queries).collect())) == expected
    monkeypatch.setattr(ranked_search, "_QUERY_CHARS", 10)
    assert sorted(map(tuple, ranked_documents(docs, queries).collect())) == expected
    assert ranked_documents(no_docs, queries).count() == 0
    assert ranked_documents(docs, queries.where("false")).count() == 0


def test_blocks_are_skipped_without_loss():
    """Forty topics and a few common words of little weight: what shares only those with a query needs no reading."""
    rng = np.random.default_rng(2)
    topics = rng.integers(0, 40, 3000)
    rows = [np.unique(np.concatenate([rng.integers(t * 20, t * 20 + 20, 12), rng.integers(800, 810, 6)])) for t in topics]
    held, term = np.array([len(r) for r in rows]), np.concatenate(rows)
    weight = rng.integers(1, 1000, len(term)) // np.where(term < 800, 1, 20) + 1
    shard = Shard(np.arange(3000), held, term, weight, 810)
    assert sorted(np.concatenate(blocks_of_similar(shard.points, 32)).tolist()) == list(range(3000))
    dense = np.zeros((3000, 810), np.int64)
    dense[np.repeat(np.arange(3000), held), term] = weight
    met = 0
    for topic in range(40):
        asked, times = np.append(np.arange(topic * 20, topic * 20 + 15), [800, 805]), rng.integers(1, 3, 17)
        best = []
        shard.search(asked, times, best, 10)
        scores = dense[:, asked] @ times
        assert sorted((-s, -d) for s, d in best) == sorted(zip((-scores).tolist(), range(3000)))[:10]
        met += int((scores > 0).sum())
    assert shard.compared < met / 10
