"""Newest lines found through a day bound, against a sort of all lines."""

from __future__ import annotations

import pytest

from dispensary.operators.reports import sales_line_report
from dispensary.operators.sales import category_revenue_monthly
from dispensary.sources.tables import SCHEMAS
from tests.frames import plan_of


@pytest.mark.parametrize("limit", [1, 4, 9, 1000])
def test_newest_lines_with_ties_null_days_and_bare_invoices(spark, limit):
    """Twenty invoices, two a day, every third without lines and some without a day."""
    days = [None if i in (3, 4) else f"2024-01-{1 + i // 2:02d} 10:00:00" for i in range(20)]
    invoices = spark.createDataFrame([(i, days[i]) for i in range(20)], "sale_id long, sold_at string")
    invoices = invoices.withColumn("sold_at", invoices["sold_at"].cast("timestamp_ntz"))
    lines = [(i * 10 + k, i, k % 2) for i in range(20) if i % 3 for k in range(i % 4)]
    items = spark.createDataFrame(lines, "item_id long, sale_id long, product_id long").selectExpr(
        "*", "1L AS quantity", "1.0 AS unit_price", "1.0 AS subtotal"
    )
    products = spark.createDataFrame([], SCHEMAS["products"]).select("product_id", "name", "sku", "category").union(
        spark.createDataFrame([(1, "Zinc", "Z", "Vitamins")], "a long, b string, c string, d string")
    )
    newest = sorted((line for line in lines if line[2] == 1), key=lambda x: (days[x[1]] or "", x[0]), reverse=True)
    got = sales_line_report(invoices, items, products, limit).orderBy("position").collect()
    assert [r.item_id for r in got] == [item for item, _, _ in newest[:limit]]


def test_revenue_joins_deal_many_lines_over_more_tasks(spark):
    """Eight partitions are the session's; with room for ten lines in each, 200 lines need twenty."""
    products = spark.createDataFrame([(i, "Baby" if i % 2 else "Pain") for i in range(5)], "product_id long, category string")
    invoices = spark.range(50).selectExpr("id AS sale_id", "TIMESTAMP_NTZ'2024-03-05 10:00:00' AS sold_at")
    lines = spark.range(200).selectExpr("id % 50 AS sale_id", "id % 5 AS product_id", "2L AS quantity", "CAST(1.5 AS DECIMAL(18,4)) AS subtotal")
    few, many = (category_revenue_monthly(invoices, lines, products, line_rows=n) for n in (1_000, 10))
    assert "RepartitionByExpression" not in plan_of(few)
    assert plan_of(many).count(", 20\n") == 2
    assert sorted(few.collect()) == sorted(many.collect()) and len(few.collect()) == 2
