"""Fingerprints of sales upload rows, and which rows are repeats.

A row's fingerprint covers its file, position and cells, so a file sent
twice produces identical rows that share one fingerprint. Identical rows are
first counted per fingerprint (a map-side combine, so a file repeated many
times costs one row per task, not one per copy); the count is then expanded
back to one flag per input row in chunks spread over tasks, so even a group
holding a large share of all rows is never produced by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.sources.uploads import read_sales_upload, sales_source_file

COPY_CHUNK = 100_000

DEDUP_COLUMNS = ["source_file", "row_index", "name", "quantity", "unit_price", "sold_at", "date_text", "time_text"]


def row_fingerprint() -> Column:
    """SHA-256 hex of 'file|row|date|time|name|quantity|price' with the price at 4 decimals."""
    return F.sha2(
        F.concat_ws(
            "|", F.col("source_file"), F.col("row_index").cast("string"), F.col("date_text"),
            F.col("time_text"), F.col("name"), F.col("quantity").cast("string"),
            F.col("unit_price").cast("decimal(18,4)").cast("string"),
        ),
        256,
    )


def fingerprint_counts(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per distinct clean row: its fingerprint, copy count and ledger status."""
    clean = parsed.filter(F.col("error").isNull()).withColumn("row_hash", row_fingerprint())
    counted = clean.groupBy("row_hash", *DEDUP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = ledger.select("row_hash").distinct().withColumn("in_ledger", F.lit(True))
    return counted.join(known, "row_hash", "left").withColumn(
        "in_ledger", F.coalesce(F.col("in_ledger"), F.lit(False))
    )


def expand_copies(df: DataFrame, copies: str = "copies", chunk: int = COPY_CHUNK) -> DataFrame:
    """One row per copy, with ``copy_index`` from 1; large counts expand in parallel chunks."""
    n = F.col(copies)
    chunked = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))))
    spread = chunked.repartition("row_hash", "_chunk") if chunk else chunked
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    expanded = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
    return expanded.withColumn("copy_index", F.col("_chunk") * chunk + F.col("_i")).drop("_chunk", "_i")


def dedup_sales_rows(sales_upload: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every clean upload row with its fingerprint and a duplicate flag.

    A row is a duplicate when its fingerprint is in the import ledger, or
    when an identical row was already counted in this batch.
    """
    counts = fingerprint_counts(read_sales_upload(sales_upload), ledger)
    rows = expand_copies(counts)
    return rows.select(
        "row_hash", "source_file", "row_index", "name", "quantity", "unit_price", "sold_at",
        (F.col("in_ledger") | (F.col("copy_index") > 1)).alias("is_duplicate"),
    )


def upload_duplicate_report(sales_upload: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per sales upload file: rows, blank, unparsable, already imported, repeated and new."""
    files = sales_upload.groupBy(sales_source_file().alias("source_file")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    parsed = read_sales_upload(sales_upload)
    parsed_counts = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("named"), F.count_if(F.col("error").isNotNull()).alias("bad")
    )
    counts = fingerprint_counts(parsed, ledger)
    dup = counts.groupBy("source_file").agg(
        F.sum(F.when(F.col("in_ledger"), F.col("copies")).otherwise(0)).alias("in_ledger"),
        F.sum(F.when(~F.col("in_ledger"), F.col("copies") - 1).otherwise(0)).alias("repeated"),
        F.sum(F.when(~F.col("in_ledger"), F.lit(1)).otherwise(0)).alias("fresh"),
    )
    joined = files.join(parsed_counts, "source_file", "left").join(dup, "source_file", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return joined.select(
        "source_file", z("rows").alias("rows"), (z("rows") - z("named")).alias("blank"), z("bad").alias("bad"),
        z("in_ledger").alias("in_ledger"), z("repeated").alias("repeated"), z("fresh").alias("fresh"),
    )
