"""Mixing, packing, search and the classifiers."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer
from dispensary.llm.mixing import mix_documents, mixture
from dispensary.llm.packing import Limits, _Words, default_tokenizer, pack_examples
from dispensary.llm.quality import quality_scores
from dispensary.llm.toxicity import drop_toxic, passages, toxicity_scores


def test_small_sources_are_repeated_within_the_limit(spark):
    docs = spark.createDataFrame([(i, "w " * 9, "big" if i < 900 else "small") for i in range(1000)], "doc_id long, text string, source string")
    used = Counter((r.source, r.doc_id) for r in mixture(docs, max_epochs=2.0, block_tokens=1000).collect())
    assert len(used) == 1000 and max(used.values()) == 2
    small = sum(n for (source, _), n in used.items() if source == "small")
    assert 195 <= small <= 200
    even = Counter(r.source for r in mixture(docs, max_epochs=None, entropy=1.0, budget=2000).collect())
    assert even["big"] == pytest.approx(100, abs=2) and even["small"] == pytest.approx(100, abs=2)


def test_blocks_hold_every_source_by_weight(spark):
    docs = spark.createDataFrame([(i, "w " * 9, "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    blocks = defaultdict(Counter)
    for r in mixture(docs, block_tokens=2000).collect():
        blocks[r.block][r.source] += 1
    assert len(blocks) == 10 and all(abs(c["a"] - c["b"]) <= 2 for c in blocks.values())


def test_mixing_odd_rows(odd_docs, no_docs):
    mixed = mix_documents(odd_docs, max_epochs=1.0)
    assert mixed.columns == odd_docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, odd_docs.collect()))
    assert mix_documents(no_docs).count() == 0


def test_packing_is_an_exact_round_trip(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = pack_examples(odd_docs, default_tokenizer(), Limits(64, 5, 40), prompt="lang").collect()
    expected = Counter()
    for r in odd_docs.collect():
        ids = [i for t in (r.lang, r.text) for i in tokenizer.encode(t or "", add_special_tokens=False).ids] + [1]
        expected[r.doc_id] += len(ids)
        pieces = {p.start: np.frombuffer(bytes(p.ids), "<u4").tolist() for p in rows if p.doc_id == r.doc_id}
        assert sum((pieces[s] for s in sorted(pieces)), []) == ids
    sequences = defaultdict(list)
    for p in rows:
        sequences[p.sequence_id].append(p)
    for pieces in sequences.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 64 and len(pieces) <= 5 and sum(p.loss_tokens for p in pieces) <= 40
    assert pack_examples(no_docs, default_tokenizer()).count() == 0


def test_words_get_the_ids_of_the_tokenizer():
    words, tokenizer = _Words(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    draw = random.Random(1)
    letters = "aZéÉİıßẞñ'’.,-!1٣क़中한ﬁΣς\u0301\u0307\u00a0\u200b_<|>"
    for word in ["İ.", "İ,", *("".join(draw.choices(letters, k=draw.randint(1, 6))) for _ in range(20_000))]:
        assert np.frombuffer(words.ids(word), "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


@pytest.mark.parametrize("scores, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_classifiers_on_held_out_labels(spark, odd_docs, no_docs, scores, label):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held = scores(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    recalls = (held["predicted"] == held[label]).groupby(held[label]).mean()
    assert recalls.min() > 0.85, recalls
    assert scores(odd_docs, labels.where("false")).where("score = 0.5").count() == odd_docs.count()
    assert scores(no_docs, labels.where("false")).count() == 0


def test_passages_cover_a_text_across_blocks(monkeypatch):
    text = "some words, née 123 and " * 40
    [(grams, starts, ends)] = passages(text)
    whole = {tuple(grams[a:b]) for a, b in zip(starts, ends)}
    monkeypatch.setattr("dispensary.llm.toxicity._BLOCK", 80)
    blocks = {tuple(g[a:b]) for g, starts, ends in passages(text) for a, b in zip(starts, ends)}
    assert whole <= blocks
    assert [len(g) for g, *_ in passages("")] == [0]


def test_toxic_documents_go_and_odd_rows_stay(spark):
    # made-up words stand for insults
    texts = [f"{'grobnik ' if i % 3 == 0 else ''}plain talk about item {i % 7} " + "and more of it " * (i % 50) for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (9001, ""), (9001, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    kept = [r.doc_id for r in drop_toxic(docs, labels, docs).collect()]
    assert kept.count(None) == 1 and kept.count(9001) == 2
    assert sorted(i for i in kept if i is not None and i < 600) == [i for i in range(600) if i % 3]
