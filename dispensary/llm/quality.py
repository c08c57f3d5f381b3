"""A quality classifier: logistic regression on hashed word n-grams.

The weights are learnt one document at a time by follow-the-regularised-leader
updates, and a document's score is a sparse dot product. N-grams are single
words and pairs, taken from the words themselves and from their shapes (letter
case, digits, punctuation and length), so junk is also known by its form.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import documents
from dispensary.llm.labelled import fit, held_out, score, training_rows

MAX_TRAINING_ROWS = 12_000

_BITS = 20
_EPOCHS = 2
_ALPHA, _BETA, _L1, _L2 = 0.5, 1.0, 0.0, 0.05

# Odd 64-bit multipliers of the n-gram hash.
_WORD, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

# Capitals become A, other letters a, digits 0; the rest stays.
_SHAPES = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)
)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers and values of a text's n-grams; the values have length 1 together."""
    raw, grams = text.encode("utf-8", "replace"), []
    for kind, source in enumerate((raw, raw.translate(_SHAPES)), 1):
        words = source.split()
        single = (np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(kind)) * _WORD
        pairs = (single[:-1] ^ (single[1:] * _NEXT)) * _WORD
        if kind == 1:
            pairs[single[:-1] == single[1:]] = _WORD  # a word said twice, whichever it is
        grams += [single, pairs]
    buckets, counts = np.unique(np.concatenate(grams) >> np.uint64(64 - _BITS), return_counts=True)
    values = np.sqrt(counts)
    return buckets.astype(np.int64), values / max(1.0, np.sqrt(counts.sum()))


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    shrunk = np.sign(z) * np.maximum(np.abs(z) - _L1, 0)
    return -shrunk / ((_BETA + np.sqrt(n)) / _ALPHA + _L2)


def _train(texts: list[str], labels: np.ndarray) -> np.ndarray:
    rows = [features(t) for t in texts]
    z, n = np.zeros(1 << _BITS), np.zeros(1 << _BITS)
    order = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for k in order.permutation(len(rows)):
            i, x = rows[k]
            w = _weights(z[i], n[i])
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -40, 40))) - labels[k]) * x
            total = n[i] + gradient * gradient
            z[i] += gradient - (np.sqrt(total) - np.sqrt(n[i])) / _ALPHA * w
            n[i] = total
    return _weights(z, n)


def _logit(text: str, weights: np.ndarray) -> float:
    buckets, values = features(text)
    return float(weights[buckets] @ values)


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Every document's quality: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Learns ``labels.quality`` from at most ``max_rows`` labelled documents; the
    held-out third of all ids is never among them. Null texts count as empty;
    an empty text scores 0.5. One row per input row.
    """
    weights = fit(training_rows(docs, labels, "quality", max_rows), _train)
    scored = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        held_out(docs["doc_id"]).alias("held_out"),
        score(docs, weights, _logit).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all stored documents."""
    return quality_scores(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
