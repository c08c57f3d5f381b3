"""Exact deduplication that holds up when a third of all rows are copies of one text.

Two texts are equal when they are identical after deleting all white space.
Copies are combined in three steps, each comparing the full texts and not only
their digests: within a task, among the tasks that share a salt, and among the
salts. However many copies a text has, the second step gets one row from each
task and the third one row from each salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import SPACE, documents, keep_rows, row_key, whole_text

SALTS = 16


def _number(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(20,0)")


def _rank(length: Column, doc_id: Column) -> Column:
    """One number that orders copies: longer originals first, then smaller ids.

    A number keeps the aggregation in Spark's hash map, where a struct would
    make it sort whole texts. Rows without an id have no rank.
    """
    return (length.cast("decimal(11,0)") * _number(2**64) + (_number(2**63 - 1) - doc_id.cast("decimal(20,0)"))).cast("decimal(38,0)")


def _bodies(docs: DataFrame, digest) -> DataFrame:
    text = whole_text(docs)
    rows = docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.length(text).alias("length"),
        F.regexp_replace(text, f"{SPACE}+", "").alias("body"),
    )
    return rows.withColumns({"digest": digest(F.col("body")), "check": F.xxhash64("body", F.length("body"))})


def _sha256(body: Column) -> Column:
    return F.unhex(F.sha2(body, 256))


def text_groups(docs: DataFrame, digest=_sha256, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: digest, check, keep_id, keep_length, group_size.

    ``keep_id`` is the row that stays: most code points in its original text,
    then the smallest doc_id. Rows without a doc_id stay only where no copy
    has one; ``keep_id`` and ``keep_length`` are then null.
    """
    local = _bodies(docs, digest).withColumn("salt", F.spark_partition_id() % salts)
    salted = local.groupBy("digest", "salt", "body", "check").agg(
        F.max(_rank(F.col("length"), F.col("doc_id"))).alias("rank"), F.count(F.lit(1)).alias("copies")
    )
    merged = salted.groupBy("digest", "body", "check").agg(
        F.max("rank").alias("rank"), F.sum("copies").alias("group_size")
    )
    low = F.col("rank") % _number(2**64)
    return merged.select(
        "digest",
        "check",
        (_number(2**63 - 1) - low).cast("bigint").alias("keep_id"),
        ((F.col("rank") - low) / _number(2**64)).cast("bigint").alias("keep_length"),
        "group_size",
    )


def exact_duplicates(docs: DataFrame, digest=_sha256, salts: int = SALTS) -> DataFrame:
    """Every document with the copy that stays for it.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the text
    without white space), one row per input row. Null texts count as empty;
    rows that repeat a doc_id and its text are kept or dropped together. An
    empty table gives an empty result.
    """
    rows = _bodies(docs, digest).select("doc_id", "digest", "check", F.sha2("body", 256).alias("text_sha256"))
    return rows.join(text_groups(docs, digest, salts), ["digest", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row left of each distinct text, all columns unchanged."""
    text = whole_text(docs)
    body = F.regexp_replace(text, f"{SPACE}+", "")
    doc_id = docs["doc_id"].cast("bigint")
    length = F.when(doc_id.isNotNull(), F.length(text).cast("bigint"))
    groups = text_groups(docs)
    keys = row_key(F.col("keep_id"), F.col("keep_length"), F.col("digest"))
    winners = groups.select(keys[0].alias("key_a"), keys[1].alias("key_b"))
    return keep_rows(docs, row_key(doc_id, length, _sha256(body)), winners)


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The exact duplicates among all stored documents."""
    return exact_duplicates(documents(spark, root))
