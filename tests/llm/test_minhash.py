"""Near duplicates by shared word pairs against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np

from dispensary.llm.minhash import shingle_set, signature, similar_documents


def pairs_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def expected(rows):
    sets = [pairs_of(text) for _, text in rows]
    root = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root = [root[a] if r == root[b] else r for r in root]
    first = {}
    for (doc_id, _), r in zip(rows, root):
        if doc_id is not None:
            first[r] = min(first.get(r, doc_id), doc_id)
    return sorted((str(d), len(s), str(first.get(r)), d == first.get(r)) for (d, _), s, r in zip(rows, sets, root))


def found(docs):
    return sorted((str(r[0]), r[1], str(r[2]), r[3]) for r in similar_documents(docs).collect())


def test_groups_match_all_pairs(spark):
    """Chains of edited copies, near and past the threshold, in texts of 2 to 400 words."""
    rng = random.Random(5)
    rows = []
    for size in (2, 5, 9, 10, 11, 20, 60, 200, 400):
        for _ in range(4):
            words = [f"w{rng.randrange(3000)}" for _ in range(size)]
            for _ in range(12):
                rows.append((len(rows) * 7 % 1009, " ".join(words)))
                words = list(words)
                for _ in range(1 + size // rng.choice((12, 18, 30))):
                    words[rng.randrange(size)] = f"W{rng.randrange(3000)}"
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs) == expected(rows)


def test_common_passage_does_not_hide_links(spark):
    """Half of each text is the same everywhere, so hubs are strangers to most members of their buckets."""
    rng = random.Random(6)
    common = " ".join(f"c{i}" for i in range(120))
    rows = []
    for _ in range(60):
        own = [f"o{rng.randrange(10**6)}" for _ in range(60)]
        rows.append((len(rows), f"{common} {' '.join(own)}"))
        rows.append((len(rows), f"{common} {' '.join(own[:-12])}"))
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert found(odd_docs) == expected(rows)
    assert similar_documents(no_docs).count() == 0


def test_signatures_agree_as_often_as_the_sets():
    """Bins agree in about the share that two sets have in common, with few shingles too."""
    for size in (10, 1000):
        shares = []
        for start in range(0, 1000, 20):
            left, right = (shingle_set(" ".join(map(str, range(start + s, start + s + size + 1)))) for s in (0, size // 10))
            shares.append((signature(left) == signature(right)).mean())
        assert abs(np.mean(shares) - 0.9 / 1.1) < 0.04
