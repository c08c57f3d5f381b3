"""The till: carts rebuilt from scan events, payments, and posting baskets
as sales, all or nothing per basket.

Carts. Events on one product in one basket only affect that product's line,
so each (basket, product) pair is folded on its own with Spark's
``aggregate`` over its few events, sorted by ``seq``.

Posting. Baskets post in pay order and a refused basket frees the stock its
lines would have taken, so products are coupled through baskets. Rather
than posting one basket at a time, every round settles all baskets whose
fate no longer depends on undecided earlier ones:

* a basket is surely accepted if every line fits even when all earlier
  undecided baskets are accepted (the most stock they could take);
* it is surely refused if some line does not fit even when all of them are
  refused (the least they could take).

The earliest undecided basket always settles, so the rounds end; with ample
stock one round settles everything. The per-product running totals behind
both bounds are computed per (product, day) and per day-prefix, so a
product that sells far more than the rest is still summed by many tasks.
A round passes on only what the next one needs: the lines of open baskets,
accepted ones between them, and each product's stock after all before. It is
pinned with a checkpoint so plans do not grow with rounds. When few lines are
left, one task posts them in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.functions.ordering import stable
from dispensary.functions.text import ustrip


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once: redelivered copies share an event id and are identical."""
    return events.dropDuplicates(["event_id"])


def sku_lookup(products: DataFrame) -> DataFrame:
    """Matching key of each code (trimmed, lower case) and its product.

    Where several products match, the first by ``precedence`` counts if there is such a column, else the lowest id.
    """
    first = F.min_by("product_id", "precedence") if "precedence" in products.columns else F.min("product_id")
    return products.groupBy(F.lower(ustrip("sku")).alias("code_key")).agg(first.alias("product_id"))


def _matched_events(events: DataFrame, products: DataFrame) -> DataFrame:
    """Cart events with their product, redelivered copies included."""
    items = events.filter(F.col("action").isin("scan", "set", "delete"))
    keyed = items.withColumn("code_key", F.lower(ustrip("code")))
    return keyed.join(sku_lookup(products), "code_key", "left")


def build_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Each basket's final cart: one row per product still in it, capped at known stock."""
    matched = _matched_events(events, products).filter(F.col("product_id").isNotNull())
    grouped = matched.groupBy("basket_id", "product_id").agg(
        # A set, so that an event counts once however often it was delivered.
        F.sort_array(F.collect_set(F.struct("seq", "action", F.col("quantity").alias("set_to"), "event_id"))).alias("steps")
    )
    stocked = grouped.join(products.select("product_id", F.col("quantity").alias("stock"), "unit_price"), "product_id")
    stock = F.col("stock")
    start = F.struct(F.lit(False).alias("in_cart"), F.lit(0).cast("bigint").alias("qty"))

    def step(state: Column, e: Column) -> Column:
        scanned = F.when(
            stock > 0,
            F.struct(F.lit(True).alias("in_cart"),
                     F.least(F.when(state["in_cart"], state["qty"]).otherwise(F.lit(0).cast("bigint")) + 1, stock)
                     .alias("qty")),
        ).otherwise(state)
        set_qty = F.greatest(F.lit(1).cast("bigint"), F.least(stock, F.coalesce(e["set_to"], F.lit(1).cast("bigint"))))
        was_set = F.when(
            state["in_cart"], F.struct(F.lit(True).alias("in_cart"), set_qty.alias("qty"))
        ).otherwise(state)
        deleted = F.struct(F.lit(False).alias("in_cart"), F.lit(0).cast("bigint").alias("qty"))
        return (
            F.when(e["action"] == "scan", scanned)
            .when(e["action"] == "set", was_set)
            .otherwise(deleted)
        )

    final = stocked.withColumn("_cart", F.aggregate("steps", start, step))
    return final.filter(F.col("_cart.in_cart")).select(
        "basket_id", "product_id", F.col("_cart.qty").alias("quantity"), "unit_price",
        (F.col("_cart.qty") * F.col("unit_price")).cast("decimal(18,4)").alias("line_total"),
    )


def unknown_codes(events: DataFrame, products: DataFrame) -> DataFrame:
    """Codes scanned in a basket that match no product, with the number of scans; blank ones are '(empty)'."""
    scans = unique_events(events).filter(F.col("action") == "scan")
    code = F.coalesce(F.nullif(F.lower(ustrip("code")), F.lit("")), F.lit("(empty)")).alias("code")
    # Codes repeat a lot, so they are counted before the catalog is asked.
    counted = scans.groupBy("basket_id", code).agg(F.count(F.lit(1)).alias("scans"))
    known = sku_lookup(products).filter("code_key NOT IN ('', '(empty)')")
    return counted.join(known, counted["code"] == known["code_key"], "left_anti")


UNKNOWN_TILL_CODES_SQL = r"""
WITH scans AS (
    SELECT DISTINCT event_id, basket_id, coalesce(nullif(lower(regexp_replace(code, '^[\s\x1C-\x1F\p{Z}]+|[\s\x1C-\x1F\p{Z}]+$', '', 'g')), ''), '(empty)') AS code
    FROM till_events WHERE action = 'scan'
)
SELECT basket_id, code, count(*) AS scans FROM scans
WHERE code NOT IN (SELECT lower(regexp_replace(sku, '^[\s\x1C-\x1F\p{Z}]+|[\s\x1C-\x1F\p{Z}]+$', '', 'g')) FROM products)
GROUP BY ALL
"""


def pay_events(events: DataFrame) -> DataFrame:
    """The pay event that counts for each paid basket: the one with the highest seq. Copies of it change nothing."""
    pays = events.filter(F.col("action") == "pay")
    return pays.groupBy("basket_id").agg(
        F.max_by(F.struct("event_at", "cashier_id", "pay_mode", "tendered", "reference_no"), "seq").alias("_p")
    ).select("basket_id", "_p.*")


def invoice_number(paid_at: str) -> Column:
    """The invoice number of a basket paid at that column's time."""
    return F.concat(F.lit("INV-"), F.date_format(paid_at, "yyyyMMddHHmmss"), F.lit("-"), F.col("basket_id").cast("string"))


def settle_payments(events: DataFrame, products: DataFrame) -> DataFrame:
    """Totals, cash, change and payment reference of each paid basket."""
    totals = build_carts(events, products).groupBy("basket_id").agg(F.sum("line_total").alias("_subtotal"))
    paid = pay_events(events).join(totals, "basket_id", "left")
    subtotal = F.coalesce(F.col("_subtotal"), F.lit(0)).cast("decimal(18,4)")
    cash_mode = F.col("pay_mode") == "Cash"
    tendered = F.coalesce(F.col("tendered"), F.lit(0).cast("decimal(18,4)"))
    ref = ustrip("reference_no")
    return paid.select(
        "basket_id", "pay_mode",
        subtotal.alias("subtotal"),
        F.lit(0).cast("decimal(18,4)").alias("discount"),
        subtotal.alias("total"),
        F.when(cash_mode, tendered).otherwise(subtotal).cast("decimal(18,4)").alias("cash"),
        F.when(cash_mode, F.greatest(F.lit(0).cast("decimal(18,4)"), tendered - subtotal))
        .otherwise(F.lit(0)).cast("decimal(18,4)").alias("change"),
        F.when(cash_mode, F.lit("-"))
        .when(ref.isNull() | (ref == ""), F.lit("Pending")).otherwise(ref).alias("reference"),
    )


def running_before(df: DataFrame, key: str, bucket: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Sums of values over earlier rows of the same ``key`` in ``order``, as the columns that ``sums`` names.

    ``bucket`` must not decrease along ``order``. Sums are taken per
    (key, bucket) and per bucket prefix, then within the bucket, so one key
    with a large share of rows is spread over its buckets.
    """
    df = df.withColumns({f"_{name}": value for name, value in sums.items()})
    per_bucket = df.groupBy(key, bucket).agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in sums))
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(key, bucket, *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}_days") for n in sums))
    inside = Window.partitionBy(key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = df.withColumns({name: F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in sums}).join(prefix, [key, bucket])
    return within.withColumns({name: F.col(name) + F.col(f"_{name}_days") for name in sums}).drop(
        *(f"_{name}{end}" for name in sums for end in ("", "_days"))
    )


_PAY_ORDER = ["pay_at", "basket_id"]
_ONE_TASK_LINES = 100_000  # so few lines are decided faster in order by one task than in rounds


@dataclass
class PostingResult:
    outcomes: DataFrame
    lines: DataFrame


def _basket_lines(events: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    pays = pay_events(events).select("basket_id", "event_at", "cashier_id")
    carts = stable(build_carts(events, products))
    totals = carts.groupBy("basket_id").agg(F.sum("line_total").alias("_total"))
    baskets = stable(pays.join(totals, "basket_id", "left").select(
        "basket_id", F.col("event_at").alias("pay_at"), "cashier_id",
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,4)").alias("total"),
        F.to_date("event_at").alias("pay_day"),
    ))
    lines = carts.join(baskets.select("basket_id", "pay_at", "pay_day", "total"), "basket_id").join(
        products.select("product_id", F.col("quantity").alias("stock")), "product_id"
    )
    return baskets, stable(lines)


def post_sales(events: DataFrame, products: DataFrame) -> DataFrame:
    """Outcome of every paid basket, posted in pay order, all or nothing."""
    return posting(events, products).outcomes


def _judge(waiting: DataFrame) -> DataFrame:
    """``waiting`` lines with the verdict on their basket: ``fits`` for sure, ``short`` for sure, or neither yet."""
    bounds = running_before(waiting, "product_id", "pay_day", _PAY_ORDER, {
        "most": F.col("quantity"), "least": F.when(F.col("accepted"), F.col("quantity")).otherwise(0),
    })
    verdict = bounds.filter(~F.col("accepted")).groupBy("basket_id").agg(
        F.bool_and(F.col("quantity") <= F.col("stock") - F.col("most")).alias("fits"),
        F.bool_or(F.col("quantity") > F.col("stock") - F.col("least")).alias("short"),
    )
    no = F.lit(False)
    return stable(waiting.join(verdict, "basket_id", "left").withColumns(
        {"fits": F.coalesce("fits", no), "short": F.coalesce("short", no)}
    ))


def _carried(judged: DataFrame) -> DataFrame:
    """The lines that the next round needs.

    What accepted baskets took before a product's first open one is deducted
    from its stock, so a round's work follows the baskets that are still open.
    """
    taken = F.col("accepted") | F.col("fits")
    place = F.struct(*_PAY_ORDER)
    left = judged.filter(~F.col("short"))
    first = left.filter(~taken).groupBy("product_id").agg(F.min(place).alias("first"))
    left = left.join(first, "product_id").withColumn("settled", taken & (place < F.col("first")))
    gone = left.groupBy("product_id").agg(F.sum(F.when(F.col("settled"), F.col("quantity")).otherwise(0)).alias("gone"))
    return left.filter(~F.col("settled")).join(gone, "product_id").select(
        "basket_id", "product_id", "pay_at", "pay_day", "quantity", (F.col("stock") - F.col("gone")).alias("stock"), taken.alias("accepted")
    )


def _in_order(waiting: DataFrame) -> DataFrame:
    """(basket_id, status) of the open baskets in ``waiting``, posted one after the other by a single task."""
    columns = ("basket_id", "accepted", "product_id", "quantity", "stock")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (line for batch in batches for line in zip(*(batch[c].tolist() for c in columns)))
        left: dict[int, int] = {}
        out = []
        for (basket, known), held in groupby(lines, itemgetter(0, 1)):
            wanted = [line[2:] for line in held]
            fits = known or all(quantity <= left.get(product, stock) for product, quantity, stock in wanted)
            if fits:
                left.update({product: left.get(product, stock) - quantity for product, quantity, stock in wanted})
            if not known:
                out.append((basket, "accepted" if fits else "short"))
        yield pd.DataFrame(out, columns=["basket_id", "status"])

    return waiting.repartition(1).sortWithinPartitions(*_PAY_ORDER).mapInPandas(run, "basket_id long, status string")


def posting(events: DataFrame, products: DataFrame) -> PostingResult:
    baskets, lines = _basket_lines(events, products)
    # A basket whose total is not positive can never post, so it takes no stock.
    taking = lines.filter(F.col("total") > 0)
    # A product whose whole demand fits its stock can never run short, so only lines of the others are judged.
    wanted = taking.groupBy("product_id").agg(F.sum("quantity").alias("_wanted"))
    waiting = stable(taking.join(wanted, "product_id").filter(F.col("_wanted") > F.col("stock")).select(
        "basket_id", "product_id", "pay_at", "pay_day", "quantity", "stock", F.lit(False).alias("accepted")
    ))
    decided = baskets.filter(F.col("total") <= 0).select("basket_id", F.lit("never").alias("status"))
    while True:
        judged = _judge(waiting)
        fresh = judged.filter(~F.col("accepted") & (F.col("fits") | F.col("short")))
        decided = decided.union(fresh.select("basket_id", F.when(F.col("fits"), "accepted").otherwise("short")).distinct())
        if judged.filter(~(F.col("accepted") | F.col("fits") | F.col("short"))).isEmpty():
            break
        waiting = stable(_carried(judged))
        if waiting.count() <= _ONE_TASK_LINES:
            decided = decided.union(_in_order(waiting))
            break
    status = stable(baskets.select("basket_id").join(decided, "basket_id", "left").select(
        "basket_id", F.coalesce("status", F.lit("accepted")).alias("status")
    ))
    # Baskets that could never post: short if a line exceeds what accepted baskets left, else no items.
    final = lines.join(status, "basket_id")
    used = running_before(
        final.join(final.filter("status = 'never'").select("product_id").distinct(), "product_id", "left_semi"),
        "product_id", "pay_day", _PAY_ORDER, {"used": F.when(F.col("status") == "accepted", F.col("quantity")).otherwise(0)},
    )
    short_never = used.filter(F.col("status") == "never").groupBy("basket_id").agg(
        F.bool_or(F.col("quantity") > F.col("stock") - F.col("used")).alias("_short")
    )
    decided = baskets.join(status, "basket_id").join(short_never, "basket_id", "left")
    reason = (
        F.when(F.col("status") == "accepted", F.lit(None).cast("string"))
        .when(F.col("status") == "short", F.lit("short_stock"))
        .when(F.coalesce(F.col("_short"), F.lit(False)), F.lit("short_stock"))
        .otherwise(F.lit("no_items"))
    )
    ok = F.col("status") == "accepted"
    outcomes = decided.select(
        "basket_id", ok.alias("accepted"), reason.alias("reason"),
        F.when(ok, invoice_number("pay_at")).alias("invoice_no"),
        F.when(ok, F.col("pay_at")).alias("sold_at"),
        F.when(ok, F.col("cashier_id")).alias("cashier_id"),
        F.when(ok, F.col("total")).alias("total_amount"),
    )
    posted_lines = final.filter(F.col("status") == "accepted").select("basket_id", "product_id", "quantity")
    return PostingResult(outcomes, posted_lines)
