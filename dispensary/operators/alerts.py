"""Stock and expiry alerts, the merged feed, its counts and its pages.

Alerts are derived from ``products`` on every read. Stock alerts exclude empty
stock from "low"; expiry alerts exclude goods already expired. Counts fuse
the three filters into one scan with ``count_if``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ordering import attach_single_row, number_rows

EXPIRY_DAYS = 60
CRITICAL_DAYS = 7
PER_PAGE = 40
ALERT_TYPES = ("out-of-stock", "low-stock", "near-expiry")


def day(value: str | dt.date) -> Column:
    """A date literal from a date or an ISO text."""
    return F.lit(str(value)).cast("date")


def _out_of_stock_filter() -> Column:
    return F.col("quantity") <= 0


def _low_stock_filter() -> Column:
    return (F.col("quantity") > 0) & (F.col("quantity") <= F.col("reorder_point"))


def _near_expiry_filter(as_of, days: int) -> Column:
    return F.col("expiration_date").between(day(as_of), F.date_add(day(as_of), days))


def out_of_stock_alerts(products: DataFrame) -> DataFrame:
    """Products with no stock, by name then id."""
    rows = products.filter(_out_of_stock_filter()).select(
        "product_id", "name", "sku", "category", "quantity"
    )
    out = number_rows(rows, [F.col("name"), F.col("product_id")])
    return out.select("position", "product_id", "name", "sku", "category", "quantity")


def _percent_filled() -> Column:
    # Double arithmetic in this order, then the integer part: 29 of 100 gives 28.
    ratio = F.col("quantity").cast("double") / F.greatest(F.lit(1), F.col("reorder_point")).cast("double")
    return F.greatest(F.lit(0), (ratio * F.lit(100.0)).cast("bigint"))


def low_stock_alerts(products: DataFrame) -> DataFrame:
    """Products with some stock at or below the reorder point, lowest stock first."""
    rows = products.filter(_low_stock_filter()).select(
        "product_id", "name", "sku", "category", "quantity", "reorder_point",
        (F.col("reorder_point") - F.col("quantity")).alias("gap"),
        _percent_filled().alias("percent_filled"),
    )
    out = number_rows(rows, [F.col("quantity"), F.col("name"), F.col("product_id")])
    return out.select(
        "position", "product_id", "name", "sku", "category", "quantity", "reorder_point",
        "gap", "percent_filled",
    )


def _days_label(days_left: Column) -> Column:
    return (
        F.when(days_left == 0, F.lit("Expires Today!"))
        .when(days_left == 1, F.lit("1 day left"))
        .otherwise(F.concat(days_left.cast("string"), F.lit(" days left")))
    )


def near_expiry_alerts(products: DataFrame, as_of, days: int = EXPIRY_DAYS) -> DataFrame:
    """Products expiring within ``days`` of ``as_of`` (both ends included)."""
    days_left = F.datediff(F.col("expiration_date"), day(as_of))
    rows = products.filter(_near_expiry_filter(as_of, days)).select(
        "product_id", "name", "sku", "category", "expiration_date",
        days_left.cast("int").alias("days_left"),
    ).withColumn(
        "urgency", F.when(F.col("days_left") <= CRITICAL_DAYS, "critical").otherwise("warning")
    ).withColumn("label", _days_label(F.col("days_left")))
    out = number_rows(rows, [F.col("expiration_date"), F.col("name"), F.col("product_id")])
    return out.select(
        "position", "product_id", "name", "sku", "category", "expiration_date",
        "days_left", "urgency", "label",
    )


def alert_counts(products: DataFrame, as_of, days: int = EXPIRY_DAYS) -> DataFrame:
    """Counts of the three alert lists in one scan; a product can count twice."""
    counts = products.agg(
        F.count_if(_out_of_stock_filter()).alias("out_of_stock"),
        F.count_if(_low_stock_filter()).alias("low_stock"),
        F.count_if(_near_expiry_filter(as_of, days)).alias("near_expiry"),
    )
    return counts.select(
        "out_of_stock", "low_stock", "near_expiry",
        (F.col("out_of_stock") + F.col("low_stock") + F.col("near_expiry")).alias("total"),
    )


def _feed_rows(products: DataFrame, as_of, days: int) -> DataFrame:
    """One row per (alert type, product), built by exploding the types that hold.

    One scan of ``products``: each product carries an array of the alert
    types it raises, which is exploded, so a product can appear twice.
    """
    days_left = F.datediff(F.col("expiration_date"), day(as_of))
    gap = F.col("reorder_point") - F.col("quantity")
    types = F.array_compact(F.array(
        F.when(_out_of_stock_filter(), F.lit(0)),
        F.when(_low_stock_filter(), F.lit(1)),
        F.when(_near_expiry_filter(as_of, days), F.lit(2)),
    ))
    exploded = products.select(
        "product_id", "name", "sku", "category", "quantity", "expiration_date",
        gap.alias("gap"), days_left.alias("days_left"),
        F.explode(types).alias("severity"),
    )
    sev = F.col("severity")
    sku = F.concat(F.lit("SKU "), F.col("sku"))
    return exploded.select(
        F.element_at(F.array(*[F.lit(t) for t in ALERT_TYPES]), sev + 1).alias("type"),
        sev.cast("int").alias("severity"),
        "product_id", "name", "sku", "category", "quantity", "expiration_date",
        F.element_at(F.array(F.lit("Out of stock"), F.lit("Low stock"), F.lit("Near expiry")), sev + 1)
        .alias("title"),
        F.when(sev == 0, F.concat(F.col("name"), F.lit(" is currently unavailable.")))
        .when(sev == 1, F.concat(F.col("name"), F.lit(" is running low.")))
        .otherwise(F.concat(
            F.col("name"), F.lit(" expires in "), F.col("days_left").cast("string"),
            F.when(F.col("days_left") == 1, F.lit(" day.")).otherwise(F.lit(" days.")),
        )).alias("summary"),
        F.when(sev == 0, F.concat(sku, F.lit(" | Qty "), F.col("quantity").cast("string")))
        .when(sev == 1, F.concat(sku, F.lit(" | Need "), F.col("gap").cast("string"),
                                 F.lit(" more to reach reorder level")))
        .otherwise(F.concat(sku, F.lit(" | Expires "), F.date_format("expiration_date", "yyyy-MM-dd")))
        .alias("meta"),
    )


def alert_feed(products: DataFrame, as_of, days: int = EXPIRY_DAYS) -> DataFrame:
    """All alerts in one list: severity, then lower-cased name, then product id."""
    rows = _feed_rows(products, as_of, days)
    out = number_rows(rows, [F.col("severity"), F.lower(F.col("name")), F.col("product_id")])
    return out.select(
        "position", "type", "severity", "product_id", "name", "sku", "category",
        "title", "summary", "meta",
    )


def alert_list(products: DataFrame, as_of, tab: str = "all", days: int = EXPIRY_DAYS) -> DataFrame:
    """The list behind one alert tab as ``(type, product_id, position)``."""
    if tab == "out-of-stock":
        df = out_of_stock_alerts(products)
    elif tab == "low-stock":
        df = low_stock_alerts(products)
    elif tab == "near-expiry":
        df = near_expiry_alerts(products, as_of, days)
    else:
        return alert_feed(products, as_of, days).select("type", "product_id", "position")
    return df.select(F.lit(tab).alias("type"), "product_id", "position")


def alert_page(
    products: DataFrame, as_of, tab: str = "all", page: int = 1, per_page: int = PER_PAGE,
    days: int = EXPIRY_DAYS,
) -> DataFrame:
    """One page of an alert list; the page number is clamped into range.

    The row count is a one-row aggregate joined back, so paging never
    collects the list; only the rows of the page survive the filter.
    """
    listed = alert_list(products, as_of, tab, days)
    requested = max(1, int(page))
    pages = listed.agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(per_page))).cast("int").alias("total_pages")
    ).withColumn("page", F.least(F.lit(requested), F.col("total_pages")).cast("int"))
    paged = attach_single_row(listed, pages).filter(
        (F.col("position") > (F.col("page") - 1) * per_page) & (F.col("position") <= F.col("page") * per_page)
    )
    return paged.select(
        "type", "product_id", "position", "page", "total_pages",
        (F.col("page") > 1).alias("has_prev"),
        (F.col("page") < F.col("total_pages")).alias("has_next"),
    )


# Reference SQL for as_of 2024-12-31 and the default windows.

OUT_OF_STOCK_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY name, product_id) AS position, product_id, name, sku, category, quantity
FROM products WHERE quantity <= 0
"""

LOW_STOCK_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY quantity, name, product_id) AS position, product_id, name, sku, category,
       quantity, reorder_point, reorder_point - quantity AS gap,
       greatest(0, CAST(trunc(CAST(quantity AS DOUBLE) / CAST(greatest(1, reorder_point) AS DOUBLE) * 100.0) AS BIGINT))
         AS percent_filled
FROM products WHERE quantity > 0 AND quantity <= reorder_point
"""

NEAR_EXPIRY_ALERTS_SQL = """
SELECT row_number() OVER (ORDER BY expiration_date, name, product_id) AS position, product_id, name, sku, category,
       expiration_date, CAST(expiration_date - DATE '2024-12-31' AS INTEGER) AS days_left,
       CASE WHEN expiration_date - DATE '2024-12-31' <= 7 THEN 'critical' ELSE 'warning' END AS urgency,
       CASE WHEN expiration_date - DATE '2024-12-31' = 0 THEN 'Expires Today!'
            WHEN expiration_date - DATE '2024-12-31' = 1 THEN '1 day left'
            ELSE CAST(expiration_date - DATE '2024-12-31' AS VARCHAR) || ' days left' END AS label
FROM products WHERE expiration_date BETWEEN DATE '2024-12-31' AND DATE '2024-12-31' + 60
"""

ALERT_COUNTS_SQL = """
SELECT o AS out_of_stock, l AS low_stock, e AS near_expiry, o + l + e AS total FROM (
  SELECT count_if(quantity <= 0) AS o,
         count_if(quantity > 0 AND quantity <= reorder_point) AS l,
         count_if(expiration_date BETWEEN DATE '2024-12-31' AND DATE '2024-12-31' + 60) AS e
  FROM products)
"""

ALERT_FEED_SQL = """
WITH feed AS (
  SELECT 'out-of-stock' AS type, 0 AS severity, product_id, name, sku, category, 'Out of stock' AS title,
         name || ' is currently unavailable.' AS summary, 'SKU ' || sku || ' | Qty ' || CAST(quantity AS VARCHAR) AS meta
  FROM products WHERE quantity <= 0
  UNION ALL
  SELECT 'low-stock', 1, product_id, name, sku, category, 'Low stock', name || ' is running low.',
         'SKU ' || sku || ' | Need ' || CAST(reorder_point - quantity AS VARCHAR) || ' more to reach reorder level'
  FROM products WHERE quantity > 0 AND quantity <= reorder_point
  UNION ALL
  SELECT 'near-expiry', 2, product_id, name, sku, category, 'Near expiry',
         name || ' expires in ' || CAST(expiration_date - DATE '2024-12-31' AS VARCHAR)
              || CASE WHEN expiration_date - DATE '2024-12-31' = 1 THEN ' day.' ELSE ' days.' END,
         'SKU ' || sku || ' | Expires ' || strftime(expiration_date, '%Y-%m-%d')
  FROM products WHERE expiration_date BETWEEN DATE '2024-12-31' AND DATE '2024-12-31' + 60)
SELECT row_number() OVER (ORDER BY severity, lower(name), product_id) AS position, type,
       CAST(severity AS INTEGER) AS severity, product_id, name, sku, category, title, summary, meta
FROM feed
"""

ALERT_PAGE_SQL = """
WITH feed AS (
  SELECT 0 AS severity, product_id, name, 'out-of-stock' AS type FROM products WHERE quantity <= 0
  UNION ALL SELECT 1, product_id, name, 'low-stock' FROM products WHERE quantity > 0 AND quantity <= reorder_point
  UNION ALL SELECT 2, product_id, name, 'near-expiry' FROM products
    WHERE expiration_date BETWEEN DATE '2024-12-31' AND DATE '2024-12-31' + 60),
ranked AS (SELECT type, product_id, row_number() OVER (ORDER BY severity, lower(name), product_id) AS position FROM feed),
pages AS (SELECT CAST(greatest(1, ceil(count(*) / 40.0)) AS INTEGER) AS total_pages FROM ranked),
shown AS (SELECT total_pages, CAST(least(1, total_pages) AS INTEGER) AS page FROM pages)
SELECT type, product_id, position, page, total_pages, page > 1 AS has_prev, page < total_pages AS has_next
FROM ranked, shown WHERE position > (page - 1) * 40 AND position <= page * 40
"""
