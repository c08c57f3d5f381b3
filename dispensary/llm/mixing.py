"""Mixing sources of documents to target weights.

A source's natural share of all tokens is raised to an exponent between 1 (keep
the proportions) and 0 (all sources alike). The exponent is found by bisection:
it meets a wanted entropy of the weights, or keeps within a limit on how often
a source is repeated. The mixture is then laid out in blocks. Each block holds
every source by its weight, and a source's documents come in a new random order
each time the source is gone through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.llm.common import WORD, documents, free_names, pin, row_key, whole_text

MAX_EPOCHS = 2.0
BLOCK_TOKENS = 10_000_000

_HALVINGS, _PASSES = 6, 4
_BUCKET_ROWS = 10_000
_SLACK = 1e-6


def _sized(docs: DataFrame) -> DataFrame:
    """One narrow row per document; tokens are words and one end mark, so no source is without any."""
    text = whole_text(docs)
    keys = row_key(docs["doc_id"].cast("bigint"), text)
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        keys[0].alias("key_a"),
        keys[1].alias("key_b"),
        docs["source"].cast("string").alias("source"),
        (F.regexp_count(text, F.lit(WORD)) + 1).cast("bigint").alias("tokens"),
    )


def _bisect(totals: DataFrame, holds: Column) -> float:
    """The smallest exponent from 0 to 1 for which ``holds`` is true, which it is from some exponent on.

    Every pass over the sources settles several halvings at once, by trying
    all the points that they could reach.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        points = [low + (high - low) * i / 2**_HALVINGS for i in range(2**_HALVINGS)]
        tried = totals.withColumn("exponent", F.explode(F.array(*map(F.lit, points))))
        raised = tried.withColumn("raised", F.pow("share", "exponent"))
        good = raised.groupBy("exponent").agg(holds.alias("holds")).where("holds").agg(F.min("exponent")).first()[0]
        if good == low:
            return low
        high = high if good is None else good
        low = max(p for p in points if p < high)
    return high


def source_weights(
    sized: DataFrame, max_epochs: float | None = None, entropy: float | None = None, budget: float | None = None
) -> DataFrame:
    """source, tokens, rows, weight and epochs (how often the source is gone through) per source.

    ``entropy`` is the wanted share, 0 to 1, of the entropy of equal weights;
    the exponent nearest to 1 that reaches it is taken. ``max_epochs`` limits
    repetition and goes first where both are given. ``budget`` is the tokens of
    the mixture; without one it is just so large that no document is left out.
    """
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    share = F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    totals = pin(totals.withColumn("share", share))
    exponent = 1.0
    if entropy is not None:
        scale = F.sum("raised")
        bits = F.log(scale) - F.sum(F.col("raised") * F.log("raised")) / scale
        exponent = _bisect(totals, bits < entropy * F.log(F.count(F.lit(1))) - 1e-12)
    if max_epochs is not None:
        per_token = F.col("raised") / F.col("share")
        size = F.lit(budget) / F.sum("tokens") / F.sum("raised") if budget else 1 / F.min(per_token)
        limited = _bisect(totals, F.max(per_token) * size <= max_epochs + _SLACK)
        exponent = limited if entropy is None else max(exponent, limited)
    everything = Window.partitionBy(F.lit(0))  # one row per source
    weight = F.pow("share", F.lit(exponent)) / F.sum(F.pow("share", F.lit(exponent))).over(everything)
    weighted = totals.withColumn("weight", weight)
    size = F.lit(float(budget)) if budget else F.max(F.col("tokens") / F.col("weight")).over(everything)
    return weighted.withColumn("budget", size).select(
        "source", "tokens", "rows", "weight", "budget", (F.col("weight") * F.col("budget") / F.col("tokens")).alias("epochs")
    )


def mixture(
    docs: DataFrame,
    max_epochs: float | None = MAX_EPOCHS,
    entropy: float | None = None,
    budget: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The mixture as a list: one row for each time that a document is used.

    Returns doc_id, key_a, key_b (which identify the row), source, tokens,
    epoch (from 0), block and place; reading by block and place gives the
    mixture in order. Null is a source like any other; null texts count as
    empty. Repeated rows are documents of their own. An empty table gives an
    empty mixture.
    """
    sized = pin(_sized(docs))
    plan = source_weights(sized, max_epochs, entropy, budget).select(
        F.col("source").alias("from"), F.col("tokens").alias("whole"), "rows", "epochs", "budget"
    )
    used = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("from")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.floor(F.col("epochs") + _SLACK).cast("int"))))
        .withColumn("place", F.shiftrightunsigned(F.xxhash64("epoch", "key_a", "key_b", "doc_id"), 11))
        .withColumn("bucket", F.floor(F.col("place") / 2.0**53 * F.ceil(F.col("rows") / _BUCKET_ROWS)))
    )
    # Running totals in two steps, within small ranges of places and over the ranges, as a source may be very large.
    run = ["from", "epoch"]
    ranges = used.groupBy(*run, "bucket").agg(F.sum("tokens").alias("size"))
    earlier = Window.partitionBy(*run).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        F.col("from").alias("_from"), F.col("epoch").alias("_epoch"), F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("skipped"),
    )
    inside = Window.partitionBy(*run, "bucket").orderBy("place", "key_a", "key_b").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("from").eqNullSafe(F.col("_from")) & (F.col("epoch") == F.col("_epoch")) & (F.col("bucket") == F.col("_bucket"))
    placed = used.withColumn("upto", F.sum("tokens").over(inside)).join(ranges, same)
    upto = F.col("skipped") + F.col("upto") + F.col("epoch") * F.col("whole")
    quota = F.col("epochs") * F.col("whole")
    blocks = F.ceil(F.col("budget") / block_tokens)
    return placed.where(upto <= quota * (1 + _SLACK)).select(
        "doc_id", "key_a", "key_b", "source", "tokens", "epoch",
        F.least(F.floor((upto - F.col("tokens")) / quota * blocks), blocks - 1).cast("bigint").alias("block"),
        "place",
    )


def mix_documents(docs: DataFrame, max_epochs: float | None = MAX_EPOCHS, **limits) -> DataFrame:
    """The documents of the mixture in its order, each as often as it is used, all columns unchanged."""
    a, b, block, place = free_names(docs, "key_a", "key_b", "block", "place")
    used = mixture(docs, max_epochs, **limits).groupBy("key_a", "key_b", "epoch").agg(F.min("block"), F.min("place"))
    used = used.drop("epoch").toDF(a, b, block, place)
    keys = row_key(docs["doc_id"].cast("bigint"), whole_text(docs))
    mixed = docs.withColumns({a: keys[0], b: keys[1]}).join(used, [a, b])
    ordered = mixed.repartitionByRange(block, place).sortWithinPartitions(block, place)
    return ordered.select(*(F.col(f"`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all stored documents, in which every document is used and none more than twice."""
    return mixture(documents(spark, root)).select("doc_id", "source", "tokens", "epoch", "block", "place")
