"""Ready-to-run jobs: each reads the stored tables under a root folder and
returns one result DataFrame.

Every function takes ``(spark, root)``; parameters use the defaults a store
manager sees on the back-office pages. ``AS_OF`` is the business day reports
are computed for, so results never depend on the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.operators import alerts, approx, checks, dedup, management, registers, reports, sales, till
from dispensary.sources import exports
from dispensary.sources.tables import Tables

AS_OF = "2024-12-31"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Catalog ------------------------------------------------------------------


# Alerts -------------------------------------------------------------------

def out_of_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.out_of_stock_alerts(_t(spark, root).products)


def low_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.low_stock_alerts(_t(spark, root).products)


def near_expiry_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.near_expiry_alerts(_t(spark, root).products, AS_OF)


def alert_counts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_counts(_t(spark, root).products, AS_OF)


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_feed(_t(spark, root).products, AS_OF)


def alert_page(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_page(_t(spark, root).products, AS_OF, tab="all", page=1)


# KPIs ---------------------------------------------------------------------

def inventory_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.inventory_kpis(_t(spark, root).products)


def expiry_kpis(spark: SparkSession, root: str) -> DataFrame:
    return sales.expiry_kpis(_t(spark, root).products, AS_OF)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue(_t(spark, root).invoices)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.top_products(t.invoice_lines, t.products)


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.best_sellers(t.products, t.invoice_lines)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.sales_kpis(t.invoices, t.invoice_lines, AS_OF)


def sales_growth(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_growth(_t(spark, root).invoices, AS_OF)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.dashboard_summary(t.products, t.invoices, t.invoice_lines, AS_OF)


def trailing_monthly_units(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.trailing_monthly_units(t.invoices, t.invoice_lines, AS_OF)


def recent_period_index(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.recent_period_index(t.invoices, t.invoice_lines, AS_OF, periods=6)


def category_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.category_revenue_monthly(t.invoices, t.invoice_lines, t.products)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_top_products(t.invoice_lines, t.products)


def approx_monthly_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return approx.approx_monthly_distinct_products(t.invoices, t.invoice_lines)


# Reports and registers ----------------------------------------------------

def sales_line_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.sales_line_report(t.invoices, t.invoice_lines, t.products)


def inventory_sales_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.inventory_sales_report(t.products, t.invoice_lines)


def combined_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.combined_report(t.invoices, t.invoice_lines, t.products)


def filter_report(spark: SparkSession, root: str) -> DataFrame:
    """The combined report narrowed to personal-care products whose cells mention 'gel'."""
    t = _t(spark, root)
    return reports.filter_report(
        t.invoices, t.invoice_lines, t.products, text="gel", product_type_filter="Personal Care"
    )


def sales_summary_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.sales_summary_report(t.invoices, t.invoice_lines, t.products)


def audit_trail(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.audit_trail(t.audit_logs, t.staff)


def transaction_details(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registers.transaction_details(t.invoices, t.invoice_lines, t.products, t.staff)


def billing_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.billing_register(_t(spark, root).invoices)


def receipts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return registers.receipts(t.invoices, t.invoice_lines, t.products, t.staff)


def search_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Sales register rows whose shown cells contain 'pm' (afternoon and evening sales)."""
    t = _t(spark, root)
    return registers.search_transactions(t.invoices, t.invoice_lines, t.products, t.staff, "sales", "pm")


# Exports ------------------------------------------------------------------

def export_inventory(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_inventory(_t(spark, root).products)


def export_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return exports.export_sales(t.invoices, t.invoice_lines, t.products)


def export_sales_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return exports.export_sales_report(t.invoices, t.invoice_lines, t.products)


# Integrity checks ---------------------------------------------------------

def reference_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.reference_check(t.invoices, t.invoice_lines, t.products, t.movements, t.staff, t.import_ledger)


def stock_ledger_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.stock_ledger_check(t.products, t.movements)


def invoice_total_check(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return checks.invoice_total_check(t.invoices, t.invoice_lines)


# Uploads ------------------------------------------------------------------


def dedup_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dedup.dedup_sales_rows(t.sales_upload, t.import_ledger)


def upload_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dedup.upload_duplicate_report(t.sales_upload, t.import_ledger)


# Stock keeping ------------------------------------------------------------


# Till ---------------------------------------------------------------------

def build_carts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return till.build_carts(t.till_events, t.products)


def settle_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return till.settle_payments(t.till_events, t.products)


# Demand forecasting -------------------------------------------------------


# Inventory import ---------------------------------------------------------


# Sales import -------------------------------------------------------------


def unknown_till_codes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return till.unknown_codes(t.till_events, t.products)


# Streaming ----------------------------------------------------------------


# Jobs on products that stock requests name ----------------------------------


# Shop management ------------------------------------------------------------

def stock_valuation(spark: SparkSession, root: str) -> DataFrame:
    return management.stock_valuation(_t(spark, root).products)


def cashier_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return management.cashier_daily_sales(t.invoices, t.invoice_lines, t.staff)


def till_cash_up(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return management.till_cash_up(t.till_events, t.products)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return management.bought_together(_t(spark, root).invoice_lines)
