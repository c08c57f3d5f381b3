"""Approximate answers for very large line tables.

``approx_top_products`` uses threshold (probability-proportional-to-size)
sampling: a line with |quantity| >= tau is always kept, a smaller one with
probability |quantity| / tau and weight sign(quantity) * tau, which makes
every name's estimate unbiased with standard deviation at most
sqrt(tau * T). Choosing tau = (eps * T / z)^2 / T bounds the error by eps * T
at z standard deviations while the expected sample has at most T / tau =
(z / eps)^2 lines, whatever the size of the table. The coin is a hash of the
line id, so a retried task keeps the same lines. When every line is at least
tau, nothing is dropped and the answer is exact.

``approx_monthly_distinct_products`` uses HyperLogLog++ with a relative
standard deviation of 0.5%, so the 2% target lies four deviations out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.functions.ordering import attach_single_row, top_rows

TOP_ERROR = 0.001
CONFIDENCE_Z = 6.0
SKETCH_BITS = 15  # 2^15 registers: a standard error of 0.6 percent


def approx_top_products(
    lines: DataFrame, products: DataFrame, k: int = 10, error: float = TOP_ERROR, z: float = CONFIDENCE_Z
) -> DataFrame:
    """Names with the most units sold, each estimate within ``error * T`` of the truth."""
    named = lines.select("item_id", "product_id", "quantity").join(
        products.select("product_id", "name"), "product_id"
    )
    total = named.agg(F.sum(F.abs("quantity")).cast("double").alias("_t"))
    tau = (F.lit(error) * F.col("_t") / F.lit(z)) ** 2 / F.greatest(F.col("_t"), F.lit(1.0))
    size = F.abs(F.col("quantity")).cast("double")
    # Uniform number in [0, 1) from the line id: stable across task retries.
    coin = (F.xxhash64("item_id").bitwiseAND(F.lit((1 << 52) - 1)).cast("double")) / F.lit(float(1 << 52))
    keep_prob = F.least(F.lit(1.0), size / F.col("_tau"))
    sampled = (
        attach_single_row(named.filter(F.col("quantity") != 0), total.withColumn("_tau", tau))
        .filter(coin < keep_prob)
        .withColumn("_w", F.when(size >= F.col("_tau"), F.col("quantity").cast("double"))
                    .otherwise(F.signum("quantity") * F.col("_tau")))
    )
    estimates = sampled.groupBy("name").agg(F.round(F.sum("_w")).cast("bigint").alias("units_estimate"))
    top = top_rows(estimates, [F.col("units_estimate").desc(), F.col("name")], k)
    return top.select("position", "name", "units_estimate")


def approx_monthly_distinct_products(invoices: DataFrame, lines: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct products sold per 'yyyy-MM' month of sale."""
    sold = invoices.filter(F.col("sold_at").isNotNull()).select(
        "sale_id", F.date_format("sold_at", "yyyy-MM").alias("month")
    )
    joined = lines.select("sale_id", "product_id").join(sold, "sale_id")
    return joined.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("product_id", F.lit(bits))).cast("bigint").alias("distinct_estimate")
    )
