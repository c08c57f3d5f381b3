"""Sales and billing registers, receipts and their text search.

Registers pick the newest invoices first (a distributed top-k on the invoice
table alone) and only then join lines, products and staff, so the line join
touches the chosen invoices only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ordering import top_rows
from dispensary.functions.text import money_text, peso, zero_pad

REGISTER_LIMIT = 20


def _newest_first() -> list[Column]:
    return [F.col("sold_at").desc_nulls_last(), F.col("sale_id").desc()]


def transaction_details(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, staff: DataFrame,
    limit: int | None = REGISTER_LIMIT,
) -> DataFrame:
    """Newest sales with display codes, 12-hour time, cashier and nested lines."""
    chosen = top_rows(invoices, _newest_first(), limit)
    items = (
        lines.join(chosen.select("sale_id"), "sale_id", "left_semi")
        .join(products.select("product_id", "name"), "product_id", "left")
        .groupBy("sale_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("item_id"),
            F.coalesce(F.col("name"), F.lit("Unknown Item")).alias("name"),
            F.col("quantity"), F.col("unit_price"), F.col("subtotal"),
        ))).alias("_items"))
    )
    joined = (
        chosen.join(items, "sale_id", "left")
        .join(staff.select(F.col("user_id").alias("cashier_id"), "username"), "cashier_id", "left")
    )
    item_type = "array<struct<name:string,quantity:bigint,unit_price:decimal(18,4),subtotal:decimal(18,4)>>"
    nested = F.transform(
        F.coalesce(F.col("_items"), F.array()),
        lambda x: F.struct(
            x["name"].alias("name"), x["quantity"].alias("quantity"),
            x["unit_price"].alias("unit_price"), x["subtotal"].alias("subtotal"),
        ),
    ).cast(item_type)
    return joined.select(
        "position", "sale_id",
        F.concat(F.lit("TID-"), zero_pad("sale_id", 4)).alias("transaction_id"),
        zero_pad("sale_id", 5).alias("series_code"),
        F.date_format("sold_at", "MM-dd-yyyy").alias("date"),
        F.date_format("sold_at", "hh:mm:ss a").alias("time"),
        "invoice_no",
        F.coalesce(F.col("username"), F.lit("N/A")).alias("cashier"),
        "total_amount",
        nested.alias("items"),
    )


def billing_register(invoices: DataFrame, limit: int | None = REGISTER_LIMIT) -> DataFrame:
    """Newest sales as billing rows with transaction id, mode, total, date and reference."""
    chosen = top_rows(invoices, _newest_first(), limit)
    ref = F.concat(
        zero_pad("sale_id", 4), F.lit("-"), F.date_format("sold_at", "HHmm"), F.lit("-"),
        F.date_format("sold_at", "MMdd"),
    )
    return chosen.select(
        "position", "sale_id",
        F.concat(F.lit("TID-"), zero_pad("sale_id", 4)).alias("transaction_id"),
        F.lit("Cash").alias("mode_payment"),
        F.col("total_amount").alias("total"),
        F.date_format("sold_at", "MM-dd-yyyy").alias("date"),
        ref.alias("ref_number"),
    )


def receipts(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, staff: DataFrame,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Receipt data for a set of sales (all when ``ids`` is None).

    ``ids`` has a ``sale_id`` column. Lines are grouped per invoice; one
    invoice's lines are few, so the per-invoice list is bounded.
    """
    chosen = invoices if ids is None else invoices.join(ids.select("sale_id"), "sale_id", "left_semi")
    line_rows = lines.select("item_id", "sale_id", "product_id", "quantity", "subtotal")
    if ids is not None:
        line_rows = line_rows.join(chosen.select("sale_id"), "sale_id", "left_semi")
    items = (
        line_rows.join(products.select("product_id", "name"), "product_id", "left")
        .groupBy("sale_id")
        .agg(F.sort_array(F.collect_list(F.struct("item_id", "name", "quantity", "subtotal"))).alias("_items"))
    )
    lines_type = "array<struct<name:string,quantity:bigint,amount:string>>"
    nested = F.transform(
        F.coalesce(F.col("_items"), F.array()),
        lambda x: F.struct(
            x["name"].alias("name"), x["quantity"].alias("quantity"), peso(x["subtotal"]).alias("amount")
        ),
    ).cast(lines_type)
    joined = chosen.join(items, "sale_id", "left").join(
        staff.select(F.col("user_id").alias("cashier_id"), "username"), "cashier_id", "left"
    )
    return joined.select(
        "sale_id", "invoice_no",
        F.date_format("sold_at", "MMMM dd, yyyy").alias("date"),
        F.date_format("sold_at", "HH:mm:ss").alias("time"),
        F.col("username").alias("cashier"),
        nested.alias("lines"),
        peso("total_amount").alias("total"),
    )


def search_transactions(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, staff: DataFrame,
    register: str = "sales", text: str = "", limit: int | None = REGISTER_LIMIT,
) -> DataFrame:
    """Rows of the sales or billing register whose shown cells contain ``text``."""
    needle = (text or "").strip().lower()
    if register == "billing":
        rows = billing_register(invoices, limit)
        cells = [F.col("transaction_id"), F.col("mode_payment"), money_text("total"), F.col("date"),
                 F.col("ref_number")]
    elif register == "sales":
        rows = transaction_details(invoices, lines, products, staff, limit)
        cells = [F.col("transaction_id"), F.col("series_code"), F.col("date"), F.col("time")]
    else:
        raise ValueError("register must be 'sales' or 'billing'")
    if needle:
        cond = F.lit(False)
        for c in cells:
            cond = cond | F.coalesce(F.lower(c).contains(F.lit(needle)), F.lit(False))
        rows = rows.filter(cond)
    return rows.select(F.lit(register).alias("register"), "position", "sale_id")


# Reference SQL for the default parameters.

_NEWEST_SALES_SQL = """
SELECT row_number() OVER (ORDER BY sold_at DESC NULLS LAST, sale_id DESC) AS position, *
FROM invoices ORDER BY position LIMIT 20
"""

TRANSACTION_DETAILS_SQL = f"""
WITH chosen AS ({_NEWEST_SALES_SQL}),
items AS (
  SELECT l.sale_id, list({{'name': coalesce(p.name, 'Unknown Item'), 'quantity': l.quantity,
                          'unit_price': l.unit_price, 'subtotal': l.subtotal}} ORDER BY l.item_id) AS items
  FROM invoice_lines l LEFT JOIN products p USING (product_id)
  WHERE l.sale_id IN (SELECT sale_id FROM chosen) GROUP BY l.sale_id)
SELECT c.position, c.sale_id, 'TID-' || printf('%04d', c.sale_id) AS transaction_id,
       printf('%05d', c.sale_id) AS series_code, strftime(c.sold_at, '%m-%d-%Y') AS date,
       strftime(c.sold_at, '%I:%M:%S %p') AS time, c.invoice_no, coalesce(s.username, 'N/A') AS cashier,
       c.total_amount, coalesce(items.items, []) AS items
FROM chosen c LEFT JOIN items USING (sale_id) LEFT JOIN staff s ON s.user_id = c.cashier_id
"""

BILLING_REGISTER_SQL = f"""
SELECT position, sale_id, 'TID-' || printf('%04d', sale_id) AS transaction_id, 'Cash' AS mode_payment,
       total_amount AS total, strftime(sold_at, '%m-%d-%Y') AS date,
       printf('%04d', sale_id) || '-' || strftime(sold_at, '%H%M') || '-' || strftime(sold_at, '%m%d') AS ref_number
FROM ({_NEWEST_SALES_SQL})
"""

RECEIPTS_SQL = """
WITH items AS (
  SELECT l.sale_id, list({'name': p.name, 'quantity': l.quantity,
                          'amount': 'PHP ' || CAST(CAST(l.subtotal AS DECIMAL(38,2)) AS VARCHAR)} ORDER BY l.item_id)
           AS lines
  FROM invoice_lines l LEFT JOIN products p USING (product_id) GROUP BY l.sale_id)
SELECT i.sale_id, i.invoice_no, strftime(i.sold_at, '%B %d, %Y') AS date, strftime(i.sold_at, '%H:%M:%S') AS time,
       s.username AS cashier, coalesce(items.lines, []) AS lines,
       'PHP ' || CAST(CAST(i.total_amount AS DECIMAL(38,2)) AS VARCHAR) AS total
FROM invoices i LEFT JOIN items USING (sale_id) LEFT JOIN staff s ON s.user_id = i.cashier_id
"""

SEARCH_TRANSACTIONS_SQL = f"""
SELECT 'sales' AS register, position, sale_id FROM ({_NEWEST_SALES_SQL})
WHERE contains(lower('TID-' || printf('%04d', sale_id)), 'pm') OR contains(printf('%05d', sale_id), 'pm')
   OR contains(lower(strftime(sold_at, '%m-%d-%Y')), 'pm') OR contains(lower(strftime(sold_at, '%I:%M:%S %p')), 'pm')
"""
