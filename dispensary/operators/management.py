"""Reports for running the shop: stock value, shifts, the cash drawer, shelf placement and reordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.text import product_type
from dispensary.operators import till
from dispensary.operators.catalog import pack_units

MONEY = "decimal(18,4)"


def stock_valuation(products: DataFrame) -> DataFrame:
    """Stock value per category at catalog prices; negative stock and prices count as 0."""
    units = pack_units(products).join(products.select("product_id", "category"), "product_id")
    return (
        units.groupBy("category", product_type("category").alias("product_type"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.sum("qty_piece").alias("units"),
            F.sum(F.col("qty_piece").cast("decimal(19,0)") * F.col("price_piece")).cast("decimal(38,4)").alias("stock_value"),
        )
    )


def cashier_daily_sales(invoices: DataFrame, lines: DataFrame, staff: DataFrame) -> DataFrame:
    """Invoices, units and revenue per cashier and day; undated invoices form a day of their own."""
    units = lines.groupBy("sale_id").agg(F.sum("quantity").alias("units"))
    days = (
        invoices.join(units, "sale_id", "left")
        .groupBy("cashier_id", F.to_date("sold_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
        )
    )
    names = staff.select(F.col("user_id").alias("cashier_id"), "username")
    return days.join(names, "cashier_id", "left").select(
        "cashier_id", "day", F.coalesce("username", F.lit("N/A")).alias("username"), "invoices", "units", "revenue"
    )


def till_cash_up(events: DataFrame, products: DataFrame) -> DataFrame:
    """Posted till sales per cashier, day and payment mode, to count the drawer against."""
    posted = till.post_sales(events, products).filter("accepted").select("basket_id", "cashier_id", "sold_at")
    paid = posted.join(till.settle_payments(events, products), "basket_id")
    sums = paid.groupBy("cashier_id", F.to_date("sold_at").alias("day"), "pay_mode").agg(
        F.count(F.lit(1)).alias("baskets"),
        *(F.sum(c).cast(MONEY).alias(name) for c, name in (("total", "total"), ("cash", "received"), ("change", "change_given"))),
    )
    short = F.col("total") - (F.col("received") - F.col("change_given"))
    return sums.withColumn("short", short.cast(MONEY))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products on the same invoice, with confidence each way and lift.

    Pairs are made within an invoice, which lists a few products, and summed in
    each task before they are shuffled.
    """
    baskets = lines.groupBy("sale_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    pairs = (
        baskets.select("items", F.posexplode("items").alias("i", "product_a"))
        .select("product_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).alias("total"))  # one row
    return (
        pairs.join(single.toDF("product_a", "n_a"), "product_a")
        .join(single.toDF("product_b", "n_b"), "product_b")
        .join(F.broadcast(total))
        .select(
            "product_a", "product_b", "invoices",
            (F.col("invoices") / F.col("n_a")).alias("confidence_ab"),
            (F.col("invoices") / F.col("n_b")).alias("confidence_ba"),
            (F.col("invoices").cast("double") * F.col("total") / F.col("n_a") / F.col("n_b")).alias("lift"),
        )
    )


def reorder_suggestions(demand: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose forecast demand exceeds their stock, with the shortfall in whole units."""
    wanted = demand.groupBy("product_id").agg(F.sum("predicted_demand").alias("demand"))
    stock = F.greatest("quantity", F.lit(0))
    return (
        products.join(wanted, "product_id")
        .select("product_id", "sku", "name", stock.alias("stock"), "demand", F.ceil(F.col("demand") - stock).alias("shortfall"))
        .filter(F.col("demand") > F.col("stock"))
    )


STOCK_VALUATION_SQL = """
SELECT category,
       CASE WHEN lower(category) LIKE '%baby%' THEN 'Mom&Baby'
            WHEN lower(category) LIKE '%vitamin%' THEN 'Supplement'
            WHEN lower(category) LIKE '%care%' OR lower(category) LIKE '%hygiene%' THEN 'Personal Care'
            ELSE 'Medicine' END AS product_type,
       count(*) AS products, sum(greatest(quantity, 0))::BIGINT AS units,
       sum(greatest(quantity, 0) * greatest(unit_price, 0)::DECIMAL(18,4))::DECIMAL(38,4) AS stock_value
FROM products GROUP BY ALL
"""

CASHIER_DAILY_SALES_SQL = """
WITH u AS (SELECT sale_id, sum(quantity) AS units FROM invoice_lines GROUP BY sale_id)
SELECT i.cashier_id, CAST(i.sold_at AS DATE) AS day, coalesce(any_value(s.username), 'N/A') AS username,
       count(*) AS invoices, coalesce(sum(u.units), 0)::BIGINT AS units, sum(i.total_amount)::DECIMAL(18,4) AS revenue
FROM invoices i LEFT JOIN u USING (sale_id) LEFT JOIN staff s ON s.user_id = i.cashier_id
GROUP BY i.cashier_id, day
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM invoice_lines),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
     p AS (SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS invoices
           FROM b a JOIN b c ON a.sale_id = c.sale_id AND a.product_id < c.product_id GROUP BY ALL)
SELECT product_a, product_b, invoices, invoices / x.n AS confidence_ab, invoices / y.n AS confidence_ba,
       invoices::DOUBLE * (SELECT count(DISTINCT sale_id) FROM b) / x.n / y.n AS lift
FROM p JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b
"""
