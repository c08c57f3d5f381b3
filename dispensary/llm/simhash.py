"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of the
document's word shingles; documents whose fingerprints differ in few bits are
near duplicates. To find such pairs without comparing all, a fingerprint is cut
into segments. Two fingerprints within the allowed distance are, in at least one
segment, so close that one lies in a small Hamming ball around the other. Each
fingerprint looks up the members of those balls in a table of segment values,
and the full distance of every hit is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import documents, keep_rows, pin, row_key, whole_text
from dispensary.llm.components import connected_components, spanning_links

SHINGLE = 4
MAX_BITS = 4
SEGMENTS = 3

_SEED = 42
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLOCK = 1 << 16


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of ``text``; 0 if it has no words.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    # bytes.split() splits at exactly the six white-space characters of the word rule
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = min(shingle, len(words)) - 1
    starts = [0, *ends[: len(ends) - last - 1].tolist()]
    stops = (ends[last:] - 1).tolist()
    hash_of, votes = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), _BLOCK):
        hashes = [hash_of(joined[a:b], _SEED) for a, b in zip(starts[i : i + _BLOCK], stops[i : i + _BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, key_a, key_b, fingerprint) per document; the keys identify its row."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    keys = row_key(docs["doc_id"].cast("bigint"), whole_text(docs))
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        keys[0].alias("key_a"),
        keys[1].alias("key_b"),
        of(whole_text(docs)).alias("fingerprint"),
    )


def _segments(count: int, max_bits: int) -> list[tuple[int, int, int]]:
    """(first bit, bits, radius) of each segment.

    With k allowed bits over m segments, some segment differs in at most k // m
    bits; of the last segments it is enough to search one bit less, since the
    bits would not suffice otherwise.
    """
    bounds = [64 * i // count for i in range(count + 1)]
    radius, spare = divmod(max_bits, count)
    return [(a, b - a, radius - (i > spare)) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits.

    A pair can come up once per segment. More segments mean fewer lookups for
    each fingerprint, fewer segments mean fewer chance hits; three suit some
    billions of fingerprints.
    """
    lookups, table = [], []
    for number, (first, width, radius) in enumerate(_segments(segments, max_bits)):
        if radius < 0:
            continue
        value = F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))
        place = F.lit(number << 58)
        balls = [sum(1 << bit for bit in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
        table.append(value.bitwiseOR(place))
        lookups += [value.bitwiseXOR(F.lit(flip)).bitwiseOR(place) for flip in balls]
    entries = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*table)).alias("place"))
    probes = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*lookups)).alias("place"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return probes.join(entries, "place").where(close).select("a", "b")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """:func:`fingerprints` with ``family``, the same number for all documents that links connect."""
    rows = pin(fingerprints(docs, shingle))
    links = near_links(rows.select("fingerprint").distinct(), max_bits)
    roots = connected_components(spanning_links(links))
    return rows.join(roots, rows["fingerprint"] == roots["node"], "left").select(
        *rows.columns, F.coalesce("root", "fingerprint").alias("family")
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that can be reached over links between fingerprints (null
    only where no member has a doc_id). Null texts count as empty; documents
    without words have fingerprint zero and link like any other. One row per
    input row; an empty table gives an empty result.
    """
    rows = _grouped(docs, shingle, max_bits)
    first = rows.groupBy("family").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "family").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group, that of the smallest doc_id, all columns unchanged."""
    rows = _grouped(docs, shingle, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key_a", "key_b")
    winners = rows.groupBy("family").agg(F.min(order).alias("first")).select("first.key_a", "first.key_b")
    return keep_rows(docs, row_key(docs["doc_id"].cast("bigint"), whole_text(docs)), winners)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near duplicates among all stored documents."""
    return near_duplicates(documents(spark, root))
