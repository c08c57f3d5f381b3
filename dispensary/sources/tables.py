"""The stored tables: their schemas and how to read them.

Each table is one Parquet dataset under a root folder, named after the table.
Reads select the declared columns by name, so extra columns in a file are
ignored and Catalyst prunes what a query does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "staff": T.StructType([
        T.StructField("user_id", T.LongType(), False),
        T.StructField("username", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("created_at", TS, True),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType(), False),
        T.StructField("sku", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("unit_price", MONEY, False),
        T.StructField("quantity", T.LongType(), False),
        T.StructField("reorder_point", T.LongType(), False),
        T.StructField("expiration_date", T.DateType(), True),
        T.StructField("created_at", TS, True),
    ]),
    "invoices": T.StructType([
        T.StructField("sale_id", T.LongType(), False),
        T.StructField("invoice_no", T.StringType(), False),
        T.StructField("sold_at", TS, True),
        T.StructField("cashier_id", T.LongType(), False),
        T.StructField("total_amount", MONEY, False),
    ]),
    "invoice_lines": T.StructType([
        T.StructField("item_id", T.LongType(), False),
        T.StructField("sale_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("quantity", T.LongType(), False),
        T.StructField("unit_price", MONEY, False),
        T.StructField("subtotal", MONEY, False),
    ]),
    "movements": T.StructType([
        T.StructField("movement_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("movement_type", T.StringType(), False),
        T.StructField("quantity", T.LongType(), False),
        T.StructField("note", T.StringType(), True),
        T.StructField("created_at", TS, True),
    ]),
    "audit_logs": T.StructType([
        T.StructField("log_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("action", T.StringType(), False),
        T.StructField("details", T.StringType(), True),
        T.StructField("created_at", TS, True),
    ]),
    "import_ledger": T.StructType([
        T.StructField("ledger_id", T.LongType(), False),
        T.StructField("row_hash", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("row_number", T.LongType(), False),
        T.StructField("sale_id", T.LongType(), False),
        T.StructField("imported_at", TS, True),
    ]),
    "stock_upload": T.StructType([
        T.StructField("source_file", T.StringType(), False),
        T.StructField("row_index", T.LongType(), False),
        T.StructField("ProductName", T.StringType(), True),
        T.StructField("quantity", T.StringType(), True),
        T.StructField("UnitPrice", T.StringType(), True),
        T.StructField("SKU", T.StringType(), True),
        T.StructField("Category", T.StringType(), True),
        T.StructField("ReorderPoint", T.StringType(), True),
        T.StructField("ExpiryDate", T.StringType(), True),
    ]),
    "sales_upload": T.StructType([
        T.StructField("source_file", T.StringType(), False),
        T.StructField("row_index", T.LongType(), False),
        T.StructField("ProductName", T.StringType(), True),
        T.StructField("quantity", T.StringType(), True),
        T.StructField("UnitPrice", T.StringType(), True),
        T.StructField("Date", T.StringType(), True),
        T.StructField("Time", T.StringType(), True),
        T.StructField("InvoiceNo", T.StringType(), True),
    ]),
    "stock_requests": T.StructType([
        T.StructField("request_id", T.LongType(), False),
        T.StructField("product_id", T.LongType(), False),
        T.StructField("movement_type", T.StringType(), False),
        T.StructField("quantity", T.LongType(), False),
        T.StructField("note", T.StringType(), True),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("requested_at", TS, False),
    ]),
    "product_requests": T.StructType([
        T.StructField("request_id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("sku", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("quantity_piece", T.StringType(), True),
        T.StructField("quantity_strip", T.StringType(), True),
        T.StructField("unit_price_piece", T.StringType(), True),
        T.StructField("unit_price_strip", T.StringType(), True),
        T.StructField("size", T.StringType(), True),
        T.StructField("expiration_date", T.StringType(), True),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("requested_at", TS, False),
    ]),
    "till_events": T.StructType([
        T.StructField("event_id", T.LongType(), False),
        T.StructField("basket_id", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("event_at", TS, False),
        T.StructField("received_at", TS, False),
        T.StructField("cashier_id", T.LongType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("code", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("pay_mode", T.StringType(), True),
        T.StructField("tendered", MONEY, True),
        T.StructField("reference_no", T.StringType(), True),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table and project it onto its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


@dataclass
class Tables:
    """Lazy access to the stored tables under one root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
