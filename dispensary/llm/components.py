"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm.common import pin


def _without_cycles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for batch in batches:
        keep = []
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            ra, rb = root(a), root(b)
            keep.append(ra != rb)
            above[max(ra, rb)] = min(ra, rb)
        yield batch[keep]


def spanning_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that still connect what ``links`` connects, fewer than nodes in each task.

    A dense group of n similar rows has up to n² links; each task passes on
    only those that join two parts it had not joined yet.
    """
    return links.select("a", "b").mapInPandas(_without_cycles, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, and then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the longest chain. Each round
    is written to the shared checkpoint folder.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = pin(links.where("a <> b").select(larger, smaller).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = up.groupBy("a").agg(F.min("b").alias("m"))
        moved = up.join(down, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = pin(moved.union(down.select("a", F.col("m").alias("b"))).distinct())


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, where a few groups may hold most rows.

    ``groups`` has one row per ``key``, with its number of rows in ``size``.
    Groups with more than a thousandth of all rows, of which there are fewer
    than a thousand, are broadcast, so that their rows need not meet in one task.
    """
    groups = pin(groups)
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * 1000 > total))
    small = groups.where(F.col(size) * 1000 <= total)
    rest = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(small, key))
