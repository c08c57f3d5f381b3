"""Sales and catalog KPIs: revenue by month, best sellers, dashboard figures.

Line-level work always aggregates by ``product_id`` before joining the
catalog, so the partial (map-side) aggregate absorbs a hot product before any
shuffle, and only one row per product crosses the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.ordering import PARTITION_ROWS, dealt, join_single_rows, partitions_for, rank_small, top_rows
from dispensary.functions.text import product_type
from dispensary.operators.alerts import EXPIRY_DAYS, day

def zero_money() -> Column:
    return F.lit(0).cast("decimal(18,4)")


def _money_sum(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), zero_money()).cast("decimal(18,4)")


def units_by_product(lines: DataFrame) -> DataFrame:
    """Units and line revenue per product id (partial aggregation absorbs hot keys)."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue")
    )


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Stored invoice totals per 'yyyy-MM' month of sale; NULL sale times form one row.

    The result has one row per month of history, a small fixed-rate bound,
    so positions come from one ordered window over the aggregate.
    """
    monthly = invoices.groupBy(F.date_format("sold_at", "yyyy-MM").alias("month")).agg(
        F.sum("total_amount").cast("decimal(18,4)").alias("revenue")
    )
    ranked = rank_small(monthly, [F.col("month").asc_nulls_first()])
    return ranked.select("position", "month", "revenue")


def top_products(lines: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Product names by units sold, top ``k``; products sharing an exact name merge."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    named = per_product.join(products.select("product_id", "name"), "product_id")
    per_name = named.groupBy("name").agg(F.sum("units").cast("bigint").alias("units"))
    top = top_rows(per_name, [F.col("units").desc(), F.col("name")], k)
    return top.select("position", "name", "units")


def best_sellers(products: DataFrame, lines: DataFrame, k: int = 12, floor: int = 12) -> DataFrame:
    """Top ``k`` names by units with unsold products at 0, scaled to bar heights."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    named = products.select("product_id", "name").join(per_product, "product_id", "left")
    per_name = named.groupBy("name").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    top = top_rows(per_name, [F.col("units").desc(), F.col("name")], k)
    return percent_of_peak(top, "units", floor).select("position", "name", "units", "height")


def percent_of_peak(df: DataFrame, value: str, floor: int, out: str = "height") -> DataFrame:
    """``max(floor, int(value / peak * 100))`` with the peak over the (small) frame.

    A frame whose peak is not positive gets the floor everywhere.
    """
    peak = F.max(value).over(Window.partitionBy())
    scaled = (F.col(value).cast("double") / peak.cast("double") * F.lit(100.0)).cast("bigint")
    return df.withColumn(
        out, F.when(peak > 0, F.greatest(F.lit(floor).cast("bigint"), scaled)).otherwise(F.lit(floor).cast("bigint"))
    )


def inventory_kpis(products: DataFrame) -> DataFrame:
    """Product and category counts with low and empty stock, in one scan."""
    return products.agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count_distinct("category").alias("category_count"),
        F.count_if(F.col("quantity") <= F.col("reorder_point")).alias("low_stock_count"),
        F.count_if(F.col("quantity") <= 0).alias("out_of_stock_count"),
    )


def expiry_kpis(products: DataFrame, as_of, days: int = EXPIRY_DAYS) -> DataFrame:
    """Products expiring by ``as_of + days``, expired ones included, and their categories."""
    expiring = products.filter(F.col("expiration_date") <= F.date_add(day(as_of), days))
    return expiring.agg(
        F.count(F.lit(1)).alias("expiring_count"),
        F.count_distinct("category").alias("expiring_categories"),
    )


def _day_start(as_of, offset: int = 0) -> Column:
    return F.date_add(day(as_of), offset).cast("timestamp_ntz")


def sales_kpis(invoices: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """The day's invoice revenue, the invoice count and the units ever sold."""
    on_day = (F.col("sold_at") >= _day_start(as_of)) & (F.col("sold_at") < _day_start(as_of, 1))
    inv = invoices.agg(
        _money_sum(F.when(on_day, F.col("total_amount"))).alias("today_sales"),
        F.count(F.lit(1)).alias("transactions_count"),
    )
    units = lines.agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("items_sold"))
    return join_single_rows(inv, units).select("today_sales", "transactions_count", "items_sold")


def sales_growth(invoices: DataFrame, as_of) -> DataFrame:
    """Revenue of days [-29, 0] against days [-59, -30], as a percent change.

    One scan: the 60-day range is a pushed-down filter, the two windows are
    conditional sums.
    """
    recent = invoices.filter(
        (F.col("sold_at") >= _day_start(as_of, -59)) & (F.col("sold_at") < _day_start(as_of, 1))
    )
    last = F.col("sold_at") >= _day_start(as_of, -29)
    sums = recent.agg(
        _money_sum(F.when(last, F.col("total_amount"))).alias("last_30"),
        _money_sum(F.when(~last, F.col("total_amount"))).alias("prev_30"),
    )
    # The coalesce guards an empty input, where the aggregate row is still produced.
    growth = F.when(
        F.col("prev_30") > 0,
        (F.col("last_30").cast("double") - F.col("prev_30").cast("double"))
        / F.col("prev_30").cast("double") * F.lit(100.0),
    ).otherwise(F.lit(0.0))
    return sums.select("last_30", "prev_30", growth.alias("growth_pct"))


def dashboard_summary(products: DataFrame, invoices: DataFrame, lines: DataFrame, as_of) -> DataFrame:
    """The one-row dashboard: catalog, expiry and sales figures for ``as_of``."""
    return join_single_rows(
        inventory_kpis(products), expiry_kpis(products, as_of),
        sales_kpis(invoices, lines, as_of), sales_growth(invoices, as_of),
    )


def trailing_monthly_units(invoices: DataFrame, lines: DataFrame, as_of, months: int = 12, floor: int = 8) -> DataFrame:
    """Units in each of the ``months`` calendar months ending with as_of's month, zero-filled."""
    spark = invoices.sparkSession
    last_month = F.trunc(day(as_of), "month")
    first_month = F.add_months(last_month, -(months - 1))
    window_start = first_month.cast("timestamp_ntz")
    window_end = F.add_months(last_month, 1).cast("timestamp_ntz")
    sold = invoices.filter((F.col("sold_at") >= window_start) & (F.col("sold_at") < window_end)).select(
        "sale_id", F.trunc(F.to_date("sold_at"), "month").alias("month")
    )
    # Join first: the date filter on invoices prunes the lines through the join
    # (broadcast or runtime bloom filter), and the month aggregate is tiny.
    per_month = lines.select("sale_id", "quantity").join(sold, "sale_id").groupBy("month").agg(
        F.sum("quantity").alias("units")
    )
    spine = spark.range(1).select(
        F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month"))).alias("month")
    )
    filled = spine.join(F.broadcast(per_month), "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("month_key"),
        F.date_format("month", "MMM").alias("label"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )
    return percent_of_peak(filled, "units", floor).select("month_key", "label", "units", "height").orderBy(
        "month_key"
    )


def recent_period_index(invoices: DataFrame, lines: DataFrame, as_of, periods: int = 1, floor: int = 8) -> DataFrame:
    """The last ``periods`` trailing months, with heights rescaled among them (rounded half up)."""
    if periods not in (1, 3, 6, 12):
        raise ValueError("periods must be 1, 3, 6 or 12")
    months = trailing_monthly_units(invoices, lines, as_of).drop("height")
    recent = months.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("month_key").desc()))).filter(
        F.col("_rank") <= periods
    )
    peak = F.greatest(F.lit(1), F.max("units").over(Window.partitionBy()))
    height = F.round(F.col("units").cast("double") / peak.cast("double") * F.lit(100.0)).cast("bigint")
    return recent.select(
        "month_key", "label", "units", F.greatest(F.lit(floor).cast("bigint"), height).alias("height")
    ).orderBy("month_key")


def category_revenue_monthly(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, line_rows: int = PARTITION_ROWS
) -> DataFrame:
    """Line revenue, units, lines and invoices per month of sale and product type."""
    typed = products.select("product_id", product_type("category").alias("product_type"))
    sold = invoices.filter(F.col("sold_at").isNotNull()).select(
        "sale_id", F.date_format("sold_at", "yyyy-MM").alias("month")
    )
    # Both joins sort the lines, so a task's memory follows the lines in its partition.
    parts = partitions_for(lines, line_rows)
    sales = dealt(lines.select("sale_id", "product_id", "quantity", "subtotal"), parts, "product_id").join(typed, "product_id")
    joined = dealt(sales, parts, "sale_id").join(sold, "sale_id")
    # Per invoice first: the distinct-invoice count then needs no second
    # distinct pass, and each invoice's lines collapse before the last shuffle.
    per_invoice = joined.groupBy("month", "product_type", "sale_id").agg(
        F.sum("subtotal").alias("revenue"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    return per_invoice.groupBy("month", "product_type").agg(
        F.sum("revenue").cast("decimal(18,4)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("invoices"),
    )


# Reference SQL for as_of 2024-12-31 and the default parameters.

INVENTORY_KPIS_SQL = """
SELECT count(*) AS product_count, count(DISTINCT category) AS category_count,
       count_if(quantity <= reorder_point) AS low_stock_count, count_if(quantity <= 0) AS out_of_stock_count
FROM products
"""

EXPIRY_KPIS_SQL = """
SELECT count(*) AS expiring_count, count(DISTINCT category) AS expiring_categories
FROM products WHERE expiration_date <= DATE '2024-12-31' + 60
"""

MONTHLY_REVENUE_SQL = """
SELECT row_number() OVER (ORDER BY month NULLS FIRST) AS position, month, revenue FROM (
  SELECT strftime(sold_at, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(18,4)) AS revenue
  FROM invoices GROUP BY 1)
"""

TOP_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY units DESC, name) AS position, name, units FROM (
  SELECT p.name, CAST(sum(l.quantity) AS BIGINT) AS units
  FROM invoice_lines l JOIN products p USING (product_id) GROUP BY p.name)
ORDER BY position LIMIT 10
"""

BEST_SELLERS_SQL = """
WITH per_name AS (
  SELECT p.name, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
  FROM products p LEFT JOIN invoice_lines l USING (product_id) GROUP BY p.name),
top AS (SELECT row_number() OVER (ORDER BY units DESC, name) AS position, name, units FROM per_name
        ORDER BY position LIMIT 12)
SELECT position, name, units,
       CASE WHEN max(units) OVER () > 0
            THEN greatest(12, CAST(trunc(CAST(units AS DOUBLE) / CAST(max(units) OVER () AS DOUBLE) * 100.0) AS BIGINT))
            ELSE 12 END AS height
FROM top
"""

SALES_KPIS_SQL = """
SELECT (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,4)) FROM invoices
        WHERE CAST(sold_at AS DATE) = DATE '2024-12-31') AS today_sales,
       (SELECT count(*) FROM invoices) AS transactions_count,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM invoice_lines) AS items_sold
"""

SALES_GROWTH_SQL = """
SELECT last_30, prev_30,
       CASE WHEN prev_30 > 0 THEN (CAST(last_30 AS DOUBLE) - CAST(prev_30 AS DOUBLE)) / CAST(prev_30 AS DOUBLE) * 100.0
            ELSE 0.0 END AS growth_pct
FROM (SELECT
  CAST(coalesce(sum(total_amount) FILTER (WHERE CAST(sold_at AS DATE) BETWEEN DATE '2024-12-31' - 29 AND DATE '2024-12-31'), 0)
       AS DECIMAL(18,4)) AS last_30,
  CAST(coalesce(sum(total_amount) FILTER (WHERE CAST(sold_at AS DATE) BETWEEN DATE '2024-12-31' - 59 AND DATE '2024-12-31' - 30), 0)
       AS DECIMAL(18,4)) AS prev_30
  FROM invoices)
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT * FROM ({INVENTORY_KPIS_SQL}), ({EXPIRY_KPIS_SQL}), ({SALES_KPIS_SQL}), ({SALES_GROWTH_SQL})
"""

TRAILING_MONTHLY_UNITS_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM
       generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
units AS (SELECT CAST(date_trunc('month', i.sold_at) AS DATE) AS month, sum(l.quantity) AS units
          FROM invoice_lines l JOIN invoices i USING (sale_id) GROUP BY 1),
filled AS (SELECT strftime(m.month, '%Y-%m') AS month_key, strftime(m.month, '%b') AS label,
                  CAST(coalesce(u.units, 0) AS BIGINT) AS units
           FROM months m LEFT JOIN units u USING (month))
SELECT month_key, label, units,
       CASE WHEN max(units) OVER () > 0
            THEN greatest(8, CAST(trunc(CAST(units AS DOUBLE) / CAST(max(units) OVER () AS DOUBLE) * 100.0) AS BIGINT))
            ELSE 8 END AS height
FROM filled
"""

RECENT_PERIOD_INDEX_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM
       generate_series(DATE '2024-07-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
units AS (SELECT CAST(date_trunc('month', i.sold_at) AS DATE) AS month, sum(l.quantity) AS units
          FROM invoice_lines l JOIN invoices i USING (sale_id) GROUP BY 1),
filled AS (SELECT strftime(m.month, '%Y-%m') AS month_key, strftime(m.month, '%b') AS label,
                  CAST(coalesce(u.units, 0) AS BIGINT) AS units
           FROM months m LEFT JOIN units u USING (month))
SELECT month_key, label, units,
       greatest(8, CAST(round(CAST(units AS DOUBLE) / CAST(greatest(1, max(units) OVER ()) AS DOUBLE) * 100.0) AS BIGINT))
         AS height
FROM filled
"""

CATEGORY_REVENUE_MONTHLY_SQL = """
SELECT strftime(i.sold_at, '%Y-%m') AS month,
       CASE WHEN lower(p.category) LIKE '%baby%' THEN 'Mom&Baby'
            WHEN lower(p.category) LIKE '%vitamin%' THEN 'Supplement'
            WHEN lower(p.category) LIKE '%care%' OR lower(p.category) LIKE '%hygiene%' THEN 'Personal Care'
            ELSE 'Medicine' END AS product_type,
       CAST(sum(l.subtotal) AS DECIMAL(18,4)) AS revenue, CAST(sum(l.quantity) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT l.sale_id) AS invoices
FROM invoice_lines l JOIN invoices i USING (sale_id) JOIN products p USING (product_id)
WHERE i.sold_at IS NOT NULL
GROUP BY 1, 2
"""
