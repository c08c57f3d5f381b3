"""Helpers shared by the corpus operators.

Documents have the columns ``doc_id`` and ``text`` and any others. Operators
read only the columns they name, so extra columns cannot clash with their own;
stages that return documents add working columns under names the input does
not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.session import checkpoint_dir

# White space that separates words: the space, tab, line feed, vertical tab,
# form feed and carriage return. Other Unicode spaces are part of words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# For bytes.translate(): lower-cases ASCII capitals and turns ASCII punctuation into spaces.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents stored under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")


def whole_text(docs: DataFrame) -> Column:
    """The text of a document; null counts as empty."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder.

    The lineage ends there, so a lost executor costs only the reading of a file.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def light(df: DataFrame, most: int = 300_000) -> DataFrame:
    """``df``, marked to be broadcast in a join if it has no more than ``most`` rows. It should be pinned and narrow."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out


def row_key(*columns: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes that together identify a row by the given columns, nulls included."""
    marked = [c for column in columns for c in (column.isNull(), column)]
    return F.xxhash64(*marked), F.xxhash64(*reversed(marked))


def keep_rows(docs: DataFrame, identity: tuple[Column, Column], winners: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose identity is among ``winners`` (columns key_a, key_b), once each.

    Rows that are equal in identity are copies of one row, and one of them
    stays. Texts are shuffled once, by keys that differ from row to row.
    """
    a, b = free_names(docs, "key_a", "key_b")
    marked = docs.withColumns({a: identity[0], b: identity[1]})
    chosen = winners.select(F.col("key_a").alias(a), F.col("key_b").alias(b)).distinct()
    return marked.join(chosen, [a, b]).dropDuplicates([a, b]).select(*(F.col(f"`{c}`") for c in docs.columns))
