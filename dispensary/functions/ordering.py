"""Positions over sorted output without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row to a single
task. That is fine after a limit, where at most ``limit`` rows remain, and is
what :func:`top_rows` does. For whole lists :func:`number_rows` sorts in a
range-partitioned shuffle, tags rows with their partition and offset, pins
the tagged rows in the shared checkpoint folder so the tags are stable, and
adds the row counts of earlier partitions. Only one row per
partition ever meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispensary.session import checkpoint_dir

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1
PARTITION_ROWS = 1_000_000  # narrow rows that a task sorts in a few hundred megabytes


def stable(df: DataFrame) -> DataFrame:
    """Pin ``df`` in the shared checkpoint folder.

    Later reads see the same rows in the same partitions, and the lineage ends
    there.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering ``df`` in ``order``.

    ``order`` must be a total order (end it with a key) so positions do not
    depend on partitioning.
    """
    tagged = stable(df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_tag"), _ROW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), part == offsets["_part"]).withColumn(
        name,
        (F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint"),
    )
    return numbered.drop("_row_tag", "_part", "_offset")


def top_rows(
    df: DataFrame, order: Sequence[Column], limit: int | None, name: str = "position"
) -> DataFrame:
    """The first ``limit`` rows of ``df`` in ``order`` with their position; all rows when None."""
    if limit is None:
        return number_rows(df, order, name)
    head = df.orderBy(*order).limit(int(limit))
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number a frame whose size has a fixed bound (months of a year, a page, a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def partitions_for(df: DataFrame, rows: int = PARTITION_ROWS) -> int | None:
    """Into how many partitions to deal ``df`` for at most about ``rows`` rows in each; None if the session's number will do."""
    parts = -(-df.count() // rows)
    return parts if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, parts: int | None, key: str) -> DataFrame:
    """``df`` in ``parts`` partitions by ``key``, which a join on ``key`` then keeps; as it is if ``parts`` is None."""
    return df.repartition(parts, key) if parts else df


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The single row is broadcast and matched on a constant key, so ``df`` is
    not shuffled.
    """
    key = "_single_row_key"
    right = one_row.withColumn(key, F.lit(1))
    return df.withColumn(key, F.lit(1)).join(F.broadcast(right), key).drop(key)


def join_single_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates side by side in one row."""
    key = "_single_row_key"
    out = frames[0].withColumn(key, F.lit(1))
    for frame in frames[1:]:
        out = out.join(F.broadcast(frame.withColumn(key, F.lit(1))), key)
    return out.drop(key)
