"""Data integrity checks: dangling references, stock against the movement
ledger, and invoice totals against their lines.

Checks over the line table aggregate by key before joining, so the shuffle
carries one partial row per key and task rather than every line, and a hot
product collapses in the map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A CSV import adjustment note carries the direction and size: '(+20)' or '(-20)'.
ADJUSTMENT_NOTE = r"CSV import adjustment \(([+-])([0-9]+)\)"


def _dangling(child: DataFrame, column: str, parent: DataFrame, parent_key: str, table: str) -> DataFrame:
    counts = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    missing = counts.join(parent.select(F.col(parent_key).alias("missing_id")), "missing_id", "left_anti")
    return missing.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "rows"
    )


def reference_check(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, movements: DataFrame,
    staff: DataFrame, ledger: DataFrame,
) -> DataFrame:
    """Rows that refer to a missing invoice, product or staff member, counted per value."""
    parts = [
        _dangling(lines, "sale_id", invoices, "sale_id", "invoice_lines"),
        _dangling(lines, "product_id", products, "product_id", "invoice_lines"),
        _dangling(movements, "product_id", products, "product_id", "movements"),
        _dangling(invoices, "cashier_id", staff, "user_id", "invoices"),
        _dangling(ledger, "sale_id", invoices, "sale_id", "import_ledger"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def signed_change() -> Column:
    """Stock change a movement stands for: 'in' adds, a CSV adjustment follows its note, others deduct."""
    sign = F.regexp_extract(F.coalesce(F.col("note"), F.lit("")), ADJUSTMENT_NOTE, 1)
    size = F.regexp_extract(F.coalesce(F.col("note"), F.lit("")), ADJUSTMENT_NOTE, 2)
    from_note = F.when(sign == "+", size.cast("bigint")).otherwise(-size.cast("bigint"))
    return (
        F.when(F.col("movement_type") == "in", F.col("quantity"))
        .when((F.col("movement_type") == "adjust") & (sign != ""), from_note)
        .otherwise(-F.col("quantity"))
    )


def stock_ledger_check(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Each product's stock against the net of its logged movements."""
    net = movements.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("movement_count"), F.sum(signed_change()).alias("movement_net")
    )
    joined = products.select("product_id", F.col("quantity").alias("stock")).join(net, "product_id", "full_outer")
    return joined.select(
        "product_id",
        F.coalesce(F.col("movement_count"), F.lit(0)).cast("bigint").alias("movement_count"),
        F.coalesce(F.col("movement_net"), F.lit(0)).cast("bigint").alias("movement_net"),
        "stock",
        (F.col("stock") - F.coalesce(F.col("movement_net"), F.lit(0))).cast("bigint").alias("difference"),
    )


def invoice_total_check(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices whose stored total differs from the sum of their remaining lines."""
    per_sale = lines.groupBy("sale_id").agg(
        F.sum("subtotal").alias("line_total"), F.count(F.lit(1)).alias("line_count")
    )
    joined = invoices.select("sale_id", "invoice_no", "total_amount").join(per_sale, "sale_id", "left")
    out = joined.select(
        "sale_id", "invoice_no", "total_amount",
        F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(18,4)").alias("line_total"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    return out.filter(F.col("total_amount") != F.col("line_total")).withColumn(
        "difference", (F.col("total_amount") - F.col("line_total")).cast("decimal(18,4)")
    )


# Reference SQL.

REFERENCE_CHECK_SQL = """
SELECT 'invoice_lines' AS table_name, 'sale_id' AS column_name, sale_id AS missing_id, count(*) AS rows
FROM invoice_lines WHERE sale_id NOT IN (SELECT sale_id FROM invoices) GROUP BY sale_id
UNION ALL
SELECT 'invoice_lines', 'product_id', product_id, count(*)
FROM invoice_lines WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL
SELECT 'movements', 'product_id', product_id, count(*)
FROM movements WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL
SELECT 'invoices', 'cashier_id', cashier_id, count(*)
FROM invoices WHERE cashier_id NOT IN (SELECT user_id FROM staff) GROUP BY cashier_id
UNION ALL
SELECT 'import_ledger', 'sale_id', sale_id, count(*)
FROM import_ledger WHERE sale_id NOT IN (SELECT sale_id FROM invoices) GROUP BY sale_id
"""

STOCK_LEDGER_CHECK_SQL = """
WITH m AS (
  SELECT product_id, count(*) AS movement_count,
         sum(CASE WHEN movement_type = 'in' THEN quantity
                  WHEN movement_type = 'adjust'
                       AND regexp_matches(coalesce(note, ''), 'CSV import adjustment \\(([+-])([0-9]+)\\)')
                  THEN CASE WHEN regexp_extract(note, 'CSV import adjustment \\(([+-])([0-9]+)\\)', 1) = '+'
                            THEN 1 ELSE -1 END
                       * CAST(regexp_extract(note, 'CSV import adjustment \\(([+-])([0-9]+)\\)', 2) AS BIGINT)
                  ELSE -quantity END) AS movement_net
  FROM movements GROUP BY product_id)
SELECT coalesce(p.product_id, m.product_id) AS product_id, coalesce(m.movement_count, 0) AS movement_count,
       CAST(coalesce(m.movement_net, 0) AS BIGINT) AS movement_net, p.quantity AS stock,
       CAST(p.quantity - coalesce(m.movement_net, 0) AS BIGINT) AS difference
FROM products p FULL OUTER JOIN m ON p.product_id = m.product_id
"""

INVOICE_TOTAL_CHECK_SQL = """
SELECT sale_id, invoice_no, total_amount, line_total, line_count,
       CAST(total_amount - line_total AS DECIMAL(18,4)) AS difference
FROM (SELECT i.sale_id, i.invoice_no, i.total_amount,
             CAST(coalesce(sum(l.subtotal), 0) AS DECIMAL(18,4)) AS line_total, count(l.item_id) AS line_count
      FROM invoices i LEFT JOIN invoice_lines l USING (sale_id) GROUP BY ALL)
WHERE total_amount <> line_total
"""
