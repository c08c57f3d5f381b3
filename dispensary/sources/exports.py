"""CSV exports of the catalog and of sales, and the spreadsheet sales report.

Each export is split in two: a function that builds the rows (a DataFrame,
checked like any other job) and ``write_csv`` that writes them. A single
file is what the import screens expect; for very large exports pass
``single_file=False`` to write ordered part files in parallel instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ordering import number_rows, top_rows
from dispensary.operators.reports import sold_lines

SALES_REPORT_LIMIT = 1000

INVENTORY_HEADER = ["ProductName", "quantity", "UnitPrice", "SKU", "Category", "ReorderPoint", "ExpiryDate"]
SALES_HEADER = ["ProductName", "quantity", "UnitPrice", "Date", "Time", "InvoiceNo"]
SALES_REPORT_HEADER = {
    "transaction_date": "Transaction Date",
    "product_name": "Product Name",
    "code": "Code",
    "category": "Category",
    "quantity": "Quantity",
    "unit_price": "Unit Price",
    "total_sales": "Total Sales",
    "payment_method": "Payment Method",
}


def export_inventory(products: DataFrame) -> DataFrame:
    """Catalog rows in the inventory upload layout, by name then id."""
    rows = products.select(
        F.col("name").alias("ProductName"), F.col("quantity"), F.col("unit_price").alias("UnitPrice"),
        F.col("sku").alias("SKU"), F.col("category").alias("Category"),
        F.col("reorder_point").alias("ReorderPoint"),
        F.coalesce(F.date_format("expiration_date", "yyyy-MM-dd"), F.lit("")).alias("ExpiryDate"),
        "product_id",
    )
    return rows.orderBy("ProductName", "product_id").select(INVENTORY_HEADER)


def export_sales(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with its invoice and product, oldest first, in the sales upload layout."""
    joined = (
        lines.select("item_id", "sale_id", "product_id", "quantity", "unit_price")
        .join(invoices.select("sale_id", "sold_at", "invoice_no"), "sale_id")
        .join(products.select("product_id", "name"), "product_id")
    )
    rows = joined.select(
        "item_id", "sold_at",
        F.col("name").alias("ProductName"), "quantity", F.col("unit_price").alias("UnitPrice"),
        F.coalesce(F.date_format("sold_at", "yyyy-MM-dd"), F.lit("")).alias("Date"),
        F.coalesce(F.date_format("sold_at", "HH:mm:ss"), F.lit("")).alias("Time"),
        F.col("invoice_no").alias("InvoiceNo"),
    )
    numbered = number_rows(rows, [F.col("sold_at").asc_nulls_first(), F.col("item_id")])
    return numbered.select("position", *SALES_HEADER)


def export_sales_report(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, limit: int | None = SALES_REPORT_LIMIT
) -> DataFrame:
    """The newest lines for the spreadsheet report."""
    rows = sold_lines(invoices, lines, products, limit).select(
        "item_id", "sold_at",
        F.coalesce(F.date_format("sold_at", "yyyy-MM-dd"), F.lit("")).alias("transaction_date"),
        "product_name", "code", "category", "quantity",
        "unit_price", F.col("subtotal").alias("total_sales"), F.lit("Cash").alias("payment_method"),
    )
    top = top_rows(rows, [F.col("sold_at").desc_nulls_last(), F.col("item_id").desc()], limit)
    return top.select("position", *SALES_REPORT_HEADER)


def write_csv(
    rows: DataFrame, path: str, order: list[str] | None = None, header: dict[str, str] | None = None,
    single_file: bool = True,
) -> None:
    """Write ``rows`` as CSV with a header, in ``order`` when given.

    ``header`` renames columns for display. With ``single_file`` the sorted
    rows stream through one writer task (the sort itself stays distributed);
    otherwise each sorted range becomes its own part file.
    """
    out = rows
    if order:
        out = out.orderBy(*order)
    if header:
        out = out.select([F.col(c).alias(header.get(c, c)) for c in out.columns])
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("errorifexists")
        .option("header", "true").option("escape", '"').option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Reference SQL for the export rows.

EXPORT_INVENTORY_SQL = """
SELECT name AS ProductName, quantity, unit_price AS UnitPrice, sku AS SKU, category AS Category,
       reorder_point AS ReorderPoint, coalesce(strftime(expiration_date, '%Y-%m-%d'), '') AS ExpiryDate
FROM products
"""

EXPORT_SALES_SQL = """
SELECT row_number() OVER (ORDER BY i.sold_at NULLS FIRST, l.item_id) AS position, p.name AS ProductName,
       l.quantity, l.unit_price AS UnitPrice, coalesce(strftime(i.sold_at, '%Y-%m-%d'), '') AS Date,
       coalesce(strftime(i.sold_at, '%H:%M:%S'), '') AS Time, i.invoice_no AS InvoiceNo
FROM invoice_lines l JOIN invoices i USING (sale_id) JOIN products p USING (product_id)
"""

EXPORT_SALES_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY i.sold_at DESC NULLS LAST, l.item_id DESC) AS position,
       coalesce(strftime(i.sold_at, '%Y-%m-%d'), '') AS transaction_date, p.name AS product_name, p.sku AS code,
       p.category, l.quantity, l.unit_price, l.subtotal AS total_sales, 'Cash' AS payment_method
FROM invoice_lines l JOIN invoices i USING (sale_id) JOIN products p USING (product_id)
ORDER BY position LIMIT 1000
"""
