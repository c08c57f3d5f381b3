"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote. All but the last keep the
columns of the documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dispensary.llm.common import documents
from dispensary.llm.exact_dedup import drop_exact_duplicates
from dispensary.llm.mixing import mix_documents
from dispensary.llm.packing import default_tokenizer, pack_examples
from dispensary.llm.simhash import drop_near_duplicates
from dispensary.llm.toxicity import drop_toxic
from dispensary.session import checkpoint_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a classifier learnt from the stored labels."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), documents(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weigh the sources; small ones are repeated, and no document is left out."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixture and lay it out in training sequences."""
    return pack_examples(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored under ``sf_dir``; each result is kept in the shared folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
