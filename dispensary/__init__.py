"""Pharmacy back-office analytics on Spark.

Catalog and stock keeping, sales posting, KPIs, reports, stock and expiry
alerts, CSV ingest without double counting, and monthly demand forecasts for
every product at once. Every operator is a function from DataFrames to
DataFrames; nothing is collected to the driver.
"""

from dispensary.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
