"""What the text classifiers share: choosing labelled rows, fitting once, scoring every document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import whole_text


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels are kept for evaluation; false for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out third.

    The rows are those with the smallest hashes of their ids, so the choice
    does not depend on how tables are stored. Null labels are left out; an id
    that is labelled twice counts with its larger label.
    """
    usable = labels.select(labels["doc_id"].cast("bigint").alias("labelled_id"), labels[label].cast("int").alias("label"))
    chosen = (
        usable.where(F.col("labelled_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("labelled_id")))
        .groupBy("labelled_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    texts = docs.select(docs["doc_id"].cast("bigint").alias("labelled_id"), whole_text(docs).alias("text"))
    # at most max_rows rows of two numbers
    return texts.join(F.broadcast(chosen), "labelled_id").select("labelled_id", "text", "label")


def fit(rows: DataFrame, train: Callable[[list[str], np.ndarray], np.ndarray]) -> np.ndarray:
    """Run ``train`` in one task over the bounded training rows and return its float32 weights."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = pd.concat(batches, ignore_index=True).sort_values(["labelled_id", "text"])
        weights = train(data["text"].tolist(), data["label"].to_numpy()) if len(data) else np.zeros(0)
        yield pd.DataFrame({"weights": [weights.astype("<f4").tobytes()]})

    fitted = rows.repartition(1).mapInPandas(run, "weights binary").collect()
    return np.frombuffer(bytes(fitted[0].weights) if fitted else b"", dtype="<f4")


def score(docs: DataFrame, weights: np.ndarray, logit: Callable[[str, np.ndarray], float]) -> Column:
    """Each text's score from 0 to 1; 0.5 for all where there was nothing to learn from."""

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            logits = np.array([logit(t, weights) if len(weights) else 0.0 for t in batch], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -40, 40))))

    return of(whole_text(docs))
