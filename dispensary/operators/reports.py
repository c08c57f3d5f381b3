"""Report tables: newest sales lines, inventory with lifetime revenue, their
union and its filters, the printable summary and the audit trail.

Top-k reports sort with ``orderBy().limit()``, which Spark runs as a
distributed top-k (each task keeps its best rows, one task merges at most
``limit`` rows per input partition). ``limit=None`` numbers the whole report
without a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ordering import attach_single_row, stable, top_rows
from dispensary.functions.text import money_text, product_type
from dispensary.operators.sales import monthly_revenue, top_products

REPORT_LIMIT = 250
AUDIT_LIMIT = 500

REPORT_COLUMNS = [
    "position", "ref_id", "source", "transaction_date", "product_name", "code", "product_type",
    "category", "quantity", "unit_price", "total_sales", "payment_method", "current_stock",
]


def sold_lines(invoices: DataFrame, lines: DataFrame, products: DataFrame, newest: int | None = None) -> DataFrame:
    """Lines with both their invoice and their product.

    With ``newest``, only lines of recent invoices are joined, the newest so
    many lines surely among them. The day from which invoices count comes from
    the invoices alone. Some have no lines, so a day that gives too few lines
    is moved back.
    """
    if newest is None:
        return _joined(invoices, lines, products)
    asked = newest
    while True:
        top = invoices.select("sold_at").orderBy(F.col("sold_at").desc_nulls_last()).limit(asked)
        found, since = top.agg(F.count(F.lit(1)), F.min(F.struct(F.col("sold_at").isNotNull(), "sold_at"))).first()
        if found < asked or not since[0]:
            return _joined(invoices, lines, products)
        rows = stable(_joined(invoices.where(F.col("sold_at") >= F.lit(since[1])), lines, products))
        if rows.count() >= newest:
            return rows
        asked *= 4


def _joined(invoices: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    return (
        lines.select("item_id", "sale_id", "product_id", "quantity", "unit_price", "subtotal")
        .join(invoices.select("sale_id", "sold_at"), "sale_id")
        .join(products.select("product_id", F.col("name").alias("product_name"),
                              F.col("sku").alias("code"), "category"), "product_id")
    )


def sales_line_report(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, limit: int | None = REPORT_LIMIT
) -> DataFrame:
    """Newest invoice lines with product, type, category and amounts."""
    rows = sold_lines(invoices, lines, products, limit).select(
        "item_id", "sold_at",
        F.lit("Sales").alias("source"),
        F.date_format("sold_at", "MM/dd/yyyy").alias("transaction_date"),
        "product_name", "code", product_type("category").alias("product_type"), "category",
        "quantity", "unit_price", F.col("subtotal").alias("total_sales"),
        F.lit("Cash").alias("payment_method"),
    )
    top = top_rows(rows, [F.col("sold_at").desc_nulls_last(), F.col("item_id").desc()], limit)
    return top.select(
        "position", "item_id", "source", "transaction_date", "product_name", "code", "product_type",
        "category", "quantity", "unit_price", "total_sales", "payment_method",
    )


def inventory_sales_report(products: DataFrame, lines: DataFrame, limit: int | None = REPORT_LIMIT) -> DataFrame:
    """Products by name with lifetime line revenue, catalog price and stock.

    The products are chosen first; a semi join then keeps only their lines
    before the revenue aggregate, so the shuffle carries one partial sum per
    chosen product and task.
    """
    chosen = top_rows(products.select("product_id", "name"), [F.col("name"), F.col("product_id")], limit)
    revenue = (
        lines.select("product_id", "subtotal")
        .join(chosen.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id").agg(F.sum("subtotal").alias("revenue"))
    )
    rows = chosen.select("product_id", "position").join(products, "product_id").join(revenue, "product_id", "left")
    return rows.select(
        "position", "product_id", F.lit("Inventory").alias("source"), F.lit("-").alias("transaction_date"),
        F.col("name").alias("product_name"), F.col("sku").alias("code"),
        product_type("category").alias("product_type"), "category", "quantity", "unit_price",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,4)").alias("total_sales"),
        F.lit("Cash").alias("payment_method"), F.col("quantity").alias("current_stock"),
    )


def combined_report(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, limit: int | None = REPORT_LIMIT
) -> DataFrame:
    """Sales line rows, then inventory rows numbered after the last sales row."""
    sales_rows = sales_line_report(invoices, lines, products, limit)
    inventory_rows = inventory_sales_report(products, lines, limit)
    last = sales_rows.agg(F.coalesce(F.max("position"), F.lit(0)).alias("_last"))
    shifted = attach_single_row(inventory_rows, last).withColumn(
        "position", F.col("position") + F.col("_last")
    ).drop("_last")
    sales_part = sales_rows.withColumnRenamed("item_id", "ref_id").withColumn(
        "current_stock", F.lit(None).cast("bigint")
    )
    inv_part = shifted.withColumnRenamed("product_id", "ref_id")
    return sales_part.select(REPORT_COLUMNS).unionByName(inv_part.select(REPORT_COLUMNS))


def _shown_cells(df: DataFrame) -> list[Column]:
    return [
        F.col("source"), F.col("transaction_date"), F.col("product_name"), F.col("code"),
        F.col("category"), F.col("product_type"), F.col("quantity").cast("string"),
        money_text("unit_price"), money_text("total_sales"),
        F.coalesce(F.col("current_stock").cast("string"), F.lit("-")),
    ]


def filter_report(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, limit: int | None = REPORT_LIMIT,
    text: str = "", category: str = "", product_type_filter: str = "", source: str = "",
) -> DataFrame:
    """Combined report rows matching free text in one shown cell and exact facets."""
    report = combined_report(invoices, lines, products, limit)
    text, category, product_type_filter, source = (
        (v or "").strip() for v in (text, category, product_type_filter, source)
    )
    if text:
        needle = F.lit(text.lower())
        hits = [F.coalesce(F.lower(c).contains(needle), F.lit(False)) for c in _shown_cells(report)]
        cond = hits[0]
        for h in hits[1:]:
            cond = cond | h
        report = report.filter(cond)
    if category:
        report = report.filter(F.col("category") == F.lit(category))
    if product_type_filter:
        report = report.filter(F.col("product_type") == F.lit(product_type_filter))
    if source:
        report = report.filter(F.col("source") == F.lit(source))
    return report


def sales_summary_report(invoices: DataFrame, lines: DataFrame, products: DataFrame, top_k: int = 10) -> DataFrame:
    """Printable summary rows: revenue per month, then the best-selling names."""
    monthly = monthly_revenue(invoices).select(
        F.lit("monthly").alias("section"), "position",
        F.coalesce(F.col("month"), F.lit("None")).alias("label"),
        F.concat(F.lit("PHP "), money_text("revenue")).alias("value"),
    )
    best = top_products(lines, products, top_k).select(
        F.lit("top_products").alias("section"), "position",
        F.substring("name", 1, 70).alias("label"), F.col("units").cast("string").alias("value"),
    )
    return monthly.unionByName(best)


def audit_trail(logs: DataFrame, staff: DataFrame, limit: int | None = AUDIT_LIMIT) -> DataFrame:
    """Newest audit entries with username, formatted time and an action class.

    """
    action = F.lower(F.col("action"))
    action_class = (
        F.when(action.contains("create"), "create")
        .when(action.contains("update"), "update")
        .when(action.contains("delete"), "delete")
        .otherwise("other")
    )
    top = top_rows(logs, [F.col("created_at").desc_nulls_last(), F.col("log_id").desc()], limit)
    named = top.join(staff.select("user_id", "username"), "user_id", "left")
    return named.select(
        "position", "log_id",
        F.coalesce(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"), F.lit("N/A")).alias("time"),
        F.coalesce(F.col("username"), F.lit("system")).alias("username"),
        "action", action_class.alias("action_class"), "details",
    )


# Reference SQL for the default parameters.

_SALES_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY i.sold_at DESC NULLS LAST, l.item_id DESC) AS position, l.item_id,
       'Sales' AS source, strftime(i.sold_at, '%m/%d/%Y') AS transaction_date, p.name AS product_name,
       p.sku AS code,
       CASE WHEN lower(p.category) LIKE '%baby%' THEN 'Mom&Baby'
            WHEN lower(p.category) LIKE '%vitamin%' THEN 'Supplement'
            WHEN lower(p.category) LIKE '%care%' OR lower(p.category) LIKE '%hygiene%' THEN 'Personal Care'
            ELSE 'Medicine' END AS product_type,
       p.category, l.quantity, l.unit_price, l.subtotal AS total_sales, 'Cash' AS payment_method
FROM invoice_lines l JOIN invoices i USING (sale_id) JOIN products p USING (product_id)
ORDER BY position LIMIT 250
"""

_INVENTORY_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY p.name, p.product_id) AS position, p.product_id, 'Inventory' AS source,
       '-' AS transaction_date, p.name AS product_name, p.sku AS code,
       CASE WHEN lower(p.category) LIKE '%baby%' THEN 'Mom&Baby'
            WHEN lower(p.category) LIKE '%vitamin%' THEN 'Supplement'
            WHEN lower(p.category) LIKE '%care%' OR lower(p.category) LIKE '%hygiene%' THEN 'Personal Care'
            ELSE 'Medicine' END AS product_type,
       p.category, p.quantity, p.unit_price,
       CAST(coalesce((SELECT sum(subtotal) FROM invoice_lines l WHERE l.product_id = p.product_id), 0)
            AS DECIMAL(18,4)) AS total_sales,
       'Cash' AS payment_method, p.quantity AS current_stock
FROM products p
ORDER BY position LIMIT 250
"""

SALES_LINE_REPORT_SQL = _SALES_ROWS_SQL

INVENTORY_SALES_REPORT_SQL = _INVENTORY_ROWS_SQL

COMBINED_REPORT_SQL = f"""
WITH s AS ({_SALES_ROWS_SQL}), v AS ({_INVENTORY_ROWS_SQL})
SELECT position, item_id AS ref_id, source, transaction_date, product_name, code, product_type, category,
       quantity, unit_price, total_sales, payment_method, CAST(NULL AS BIGINT) AS current_stock FROM s
UNION ALL
SELECT position + (SELECT coalesce(max(position), 0) FROM s), product_id, source, transaction_date, product_name,
       code, product_type, category, quantity, unit_price, total_sales, payment_method, current_stock FROM v
"""

FILTER_REPORT_SQL = f"""
SELECT * FROM ({COMBINED_REPORT_SQL})
WHERE product_type = 'Personal Care'
  AND (contains(lower(source), 'gel') OR contains(lower(transaction_date), 'gel')
       OR contains(lower(product_name), 'gel') OR contains(lower(code), 'gel')
       OR contains(lower(category), 'gel') OR contains(lower(product_type), 'gel')
       OR contains(CAST(quantity AS VARCHAR), 'gel')
       OR contains(CAST(CAST(unit_price AS DECIMAL(38,2)) AS VARCHAR), 'gel')
       OR contains(CAST(CAST(total_sales AS DECIMAL(38,2)) AS VARCHAR), 'gel')
       OR contains(coalesce(CAST(current_stock AS VARCHAR), '-'), 'gel'))
"""

SALES_SUMMARY_REPORT_SQL = """
SELECT 'monthly' AS section, row_number() OVER (ORDER BY month NULLS FIRST) AS position,
       coalesce(month, 'None') AS label, 'PHP ' || CAST(CAST(revenue AS DECIMAL(38,2)) AS VARCHAR) AS value
FROM (SELECT strftime(sold_at, '%Y-%m') AS month, sum(total_amount) AS revenue FROM invoices GROUP BY 1)
UNION ALL
SELECT 'top_products', position, substr(name, 1, 70), CAST(units AS VARCHAR) FROM (
  SELECT row_number() OVER (ORDER BY units DESC, name) AS position, name, units FROM (
    SELECT p.name, CAST(sum(l.quantity) AS BIGINT) AS units
    FROM invoice_lines l JOIN products p USING (product_id) GROUP BY p.name)
  ORDER BY position LIMIT 10)
"""

AUDIT_TRAIL_SQL = """
SELECT a.position, a.log_id, coalesce(strftime(a.created_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS time,
       coalesce(s.username, 'system') AS username, a.action,
       CASE WHEN contains(lower(a.action), 'create') THEN 'create'
            WHEN contains(lower(a.action), 'update') THEN 'update'
            WHEN contains(lower(a.action), 'delete') THEN 'delete' ELSE 'other' END AS action_class,
       a.details
FROM (SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, log_id DESC) AS position, *
      FROM audit_logs ORDER BY position LIMIT 500) a
LEFT JOIN staff s USING (user_id)
"""
