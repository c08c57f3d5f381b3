"""Deduplication against brute force on small, odd rows."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from dispensary.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from dispensary.llm.simhash import drop_near_duplicates, near_duplicates
from dispensary.llm.substring_dedup import _repeated, _rows, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def test_exact_duplicates_keep_the_longest_then_first(odd_docs):
    rows = odd_docs.collect()
    best = {}
    for r in rows:
        if r.doc_id is not None:
            key = "".join(words(r.text))
            best[key] = min(best.get(key, (1, 0)), (-len(r.text or ""), r.doc_id))
    expected = sorted((r.doc_id or -1, best["".join(words(r.text))][1]) for r in rows)
    assert sorted((r.doc_id or -1, r.keep_id) for r in exact_duplicates(odd_docs).collect()) == expected


def test_equal_digests_do_not_merge_different_texts(odd_docs):
    same = exact_duplicates(odd_docs, digest=lambda body: F.lit(b"same"))
    assert sorted(map(str, same.collect())) == sorted(map(str, exact_duplicates(odd_docs).collect()))


def test_one_row_of_each_text_stays(odd_docs, no_docs):
    kept = drop_exact_duplicates(odd_docs)
    texts = ["".join(words(r.text)) for r in kept.collect()]
    assert sorted(texts) == sorted({"".join(words(r.text)) for r in odd_docs.collect()})
    assert kept.columns == odd_docs.columns
    assert drop_exact_duplicates(no_docs).count() == exact_duplicates(no_docs).count() == 0


def simhash(text):
    tokens = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = [f"w{i}" for i in range(400)]
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 9)] + [" ".join(base), "", None, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [simhash(t) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = sorted(map(tuple, near_duplicates(docs).collect()))
    assert got == [(i, f"{prints[i]:016x}", root[i]) for i in range(len(texts))]
    assert len(set(root)) < len(texts) - 5


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == near_duplicates(odd_docs).select("component_id").distinct().count()
    assert drop_near_duplicates(no_docs).count() == 0


def test_repeated_passages_go_from_later_documents(odd_docs, no_docs):
    rows = [r for r in odd_docs.collect()]
    first = {}
    for r in rows:
        tokens = words(r.text)
        for i in range(len(tokens) - 12):
            if r.doc_id is not None:
                key = tuple(tokens[i : i + 13])
                first[key] = min(first.get(key, r.doc_id), r.doc_id)
    expected = []
    for r in rows:
        tokens = words(r.text)
        gone = set()
        for i in range(len(tokens) - 12):
            if r.doc_id is not None and first[tuple(tokens[i : i + 13])] < r.doc_id:
                gone |= set(range(i, i + 13))
        expected.append((str(r.doc_id), len(tokens), len(gone), " ".join(t for i, t in enumerate(tokens) if i not in gone)))
    got = [(str(r.doc_id), r.n_words, r.n_removed, r.text) for r in without_repeats(odd_docs).collect()]
    assert sorted(got) == sorted(expected)
    assert sum(r[2] for r in got) > 0
    assert without_repeats(no_docs).count() == 0


def test_found_repeats_are_sent_in_few_rows():
    """Fifty documents with the same two windows: what the last 49 lose fits one row for each of four groups."""
    docs, names = np.repeat(np.arange(50), 2), np.tile(np.array([7, 9], np.uint64), 50)
    rows = pd.DataFrame([*_rows(np.zeros(100, np.int64), False, docs, names)], columns=["bucket", "settled", "ids", "counts", "names"])
    found = _repeated(rows, 4)
    assert found["home"].tolist() == [0, 1, 2, 3]
    lost = [(i, n) for ids, held in zip(found["ids"], found["names"]) for i, n in zip(np.repeat(np.frombuffer(ids, np.int64), 2), np.frombuffer(held, np.uint64))]
    assert sorted(lost) == [(i, n) for i in range(1, 50) for n in (7, 9)]
