"""A toxicity classifier on subwords.

Every character n-gram of a word has an embedding. The embeddings of a short
passage are averaged, and a linear softmax on the average gives its score. A
document is as toxic as its most toxic passage, so a few words count as much in
a long text as in a short one. Embeddings and softmax are trained together: first
on whole texts, then on the passage of each that looks most toxic. A misspelt word
that was never seen still shares most n-grams with the word it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import LETTERS, documents
from dispensary.llm.labelled import fit, held_out, score, training_rows

MAX_TRAINING_ROWS = 8_000
THRESHOLD = 0.7

_BITS = 20
_SIZES = (3, 4, 5)
_SIZE = 8
_STEP = 10  # bytes from one passage to the next; each is two steps long
_FEW = 20  # a passage of fewer n-grams is averaged as if the missing ones said nothing
_UPDATES = 25_000  # training documents gone through, the same however many there are
_WHOLE_TEXTS = 6_000  # so many of these updates come first and take whole texts
_RATE = 0.2
_MIN_DOCUMENTS = 5  # an n-gram in fewer training documents than this is not learnt
_CALIBRATION = 8  # every eighth training row sets the threshold and trains nothing
_ALARM_COST = 5  # a clean document taken for toxic counts as so many toxic ones missed, both as shares

# Odd 64-bit multipliers, one for each byte of an n-gram and one for the final mix.
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 2**64)) for i in range(max(_SIZES))]
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 100_000 * _STEP


def passages(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a text: bucket numbers of its n-grams in order, and where each passage starts and ends in them.

    An n-gram is bytes of one word, a space before and after it included.
    """
    data = b" " + text.encode("utf-8", "replace").translate(LETTERS) + b" "
    for start in range(0, len(data), _BLOCK):
        yield _grams(np.frombuffer(data[start : start + _BLOCK + _STEP + max(_SIZES) - 1], np.uint8))


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    space, wide = data == 32, data.astype(np.uint64)
    sums, inside = wide * _FACTORS[0], np.zeros(len(data), bool)
    buckets = np.full((len(data), len(_SIZES)), -1, np.int32)
    for n in range(2, max(_SIZES) + 1):
        count = len(data) - n + 1
        if count <= 0:
            break
        sums = sums[:count] + wide[n - 1 :] * _FACTORS[n - 1]
        inside = inside[:count] | space[n - 2 : -1] if n > 2 else inside[:count]
        if n in _SIZES:
            mixed = (sums ^ (sums >> np.uint64(29))) * _MIX
            buckets[:count, _SIZES.index(n)] = np.where(inside, -1, (mixed >> np.uint64(64 - _BITS)).astype(np.int32))
    buckets = buckets[: _BLOCK + _STEP]
    used = buckets >= 0
    steps = _running(used.sum(axis=1))
    bounds = np.append(steps[:-1:_STEP], [steps[-1]] * 2)
    return buckets[used], bounds[:-2], bounds[2:]


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2... values."""
    return np.concatenate([[0], np.cumsum(values)])


def _averages(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = _running(values.astype(float))
    return (sums[ends] - sums[starts]) / np.maximum(ends - starts, _FEW)


def _known_passages(text: str, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a whole text, with the places of known n-grams in the table of vectors."""
    parts, held = [], 0
    for grams, starts, ends in passages(text):
        found = places[grams]
        before = _running(found >= 0)
        parts.append((found[found >= 0], before[starts] + held, before[ends] + held))
        held += int(before[-1])
    grams, starts, ends = map(np.concatenate, zip(*parts))
    return grams, starts[ends > starts], ends[ends > starts]


def _train(texts: list[str], labels: np.ndarray) -> np.ndarray:
    frequency = np.zeros(1 << _BITS, np.int32)
    for text in texts:
        frequency[np.unique(np.concatenate([grams for grams, *_ in passages(text)]))] += 1
    known = np.flatnonzero(frequency >= _MIN_DOCUMENTS)
    places = np.full(1 << _BITS, -1, np.int32)
    places[known] = np.arange(len(known))
    rows = {k: _known_passages(text, places) for k, text in enumerate(texts) if k % _CALIBRATION}
    learnt = [k for k, (grams, *_) in rows.items() if len(grams)]

    order = np.random.default_rng(0)
    vectors = order.normal(0, 1 / _SIZE, (len(known), _SIZE)).astype(np.float32)
    seen = np.full(len(known), 1e-8, np.float32)
    softmax, softmax_seen, offset = np.zeros((_SIZE, 2), np.float32), np.full((_SIZE, 2), 1e-8, np.float32), np.zeros(2)
    rounds = -(-_UPDATES // max(1, len(learnt)))
    for update, k in enumerate(k for _ in range(rounds) for k in order.permutation(learnt)):
        grams, starts, ends = rows[k]
        if update >= _WHOLE_TEXTS:
            worst = _averages(vectors[grams] @ (softmax[:, 1] - softmax[:, 0]), starts, ends).argmax()
            grams = grams[starts[worst] : ends[worst]]
        i = np.unique(grams)
        share = np.float32(1 / max(_FEW, len(i)))
        mean = vectors[i].sum(axis=0) * share
        error = np.exp((z := mean @ softmax + offset) - z.max())
        error /= error.sum()
        error[labels[k]] -= 1
        back, slope = (softmax @ error).astype(np.float32), np.outer(mean, error)
        softmax_seen += slope * slope
        softmax -= 0.2 * _RATE * slope / np.sqrt(softmax_seen)
        offset -= 0.01 * error
        seen[i] += share * share * (back @ back) / _SIZE
        vectors[i] -= (_RATE * share / np.sqrt(seen[i]))[:, None] * back

    # Only the difference of the two classes counts, so one number per n-gram is enough to score with.
    weights = np.full((1 << _BITS) + 1, np.nan, np.float32)
    weights[known] = vectors @ (softmax[:, 1] - softmax[:, 0])
    weights[-1] = 0
    logits = np.array([_logit(t, weights) for t in texts[::_CALIBRATION]])
    weights[-1] = np.log(THRESHOLD / (1 - THRESHOLD)) - _best_cut(logits, labels[::_CALIBRATION])
    return weights


def _best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The logit that best parts the classes, by the shares of each that lie on the wrong side."""
    if len(set(labels)) < 2:
        return float(_one_class_cut(logits, labels))
    order = np.argsort(logits)
    logits, labels = logits[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(labels == 1)]) / (labels == 1).sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(labels == 0)]) / (labels == 0).sum()
    best = np.flatnonzero((total := missed + _ALARM_COST * alarms) == total.min())
    low, high = max(best[0] - 1, 0), min(best[-1], len(logits) - 1)
    return float(logits[low] + logits[high]) / 2


def _one_class_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """A cut that leaves all rows on the side of their only class."""
    return logits.min() - 1 if labels[0] else logits.max() + 1


def _logit(text: str, weights: np.ndarray) -> float:
    """That of the most toxic passage; very low if no n-gram is known."""
    worst = []
    for grams, starts, ends in passages(text):
        found = weights[grams]
        known = ~np.isnan(found)
        before = _running(known)
        starts, ends = before[starts], before[ends]
        worst.append(_averages(found[known], starts, ends)[ends > starts].max(initial=-np.inf))
    return float(max(worst) + weights[-1]) if max(worst) > -np.inf else -40.0


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score and predicted (1 from a score of 0.7).

    Learns ``labels.toxic`` from at most ``max_rows`` labelled documents; the
    held-out third of all ids is never among them. Null texts count as empty;
    a text without any known subword is not toxic. One row per input row.
    """
    weights = fit(training_rows(docs, labels, "toxic", max_rows), _train)
    scored = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        held_out(docs["doc_id"]).alias("held_out"),
        score(docs, weights, _logit).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """``docs`` without the toxic ones, all columns unchanged; ``labelled`` has the documents of ``labels``.

    Null and empty texts are not toxic and stay. Repeated rows all stay or all go.
    """
    weights = fit(training_rows(labelled, labels, "toxic", max_rows), _train)
    return docs.where(score(docs, weights, _logit) < THRESHOLD)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of all stored documents."""
    return toxicity_scores(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
