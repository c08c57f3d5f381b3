"""Near-duplicate documents by MinHash signatures and the Jaccard similarity of their word pairs.

One hash of every shingle serves the whole signature: the hash range is cut into
bins, and a bin's value is the smallest hash in it. A bin that no shingle falls
into takes the value of another one, looked up in an order of its own (optimal
densification), so short texts are compared as fairly as long ones. Runs of bins
form bands, and documents that agree in a band share a bucket.

The members of a bucket are tied to hubs and not to one another, so a bucket of
n near copies gives n - 1 pairs. Every pair is confirmed on the full shingle
sets. Where a bucket still holds documents that nothing connects, those outside
the first component are compared with all others there, block by block within a
task, so that no link is lost and no list of all pairs is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import documents, light, pin, row_key, whole_text
from dispensary.llm.components import attach, connected_components

SHINGLE = 2
PERCENT = 80

BINS, BANDS, ROWS = 256, 40, 5  # a pair at the threshold shares no bucket about once in 8 million times
SALTS = 32

_HELD_SETS = 512  # shingle sets that a task compares others with
_TRIES = 8  # other bins that an empty one asks before all are searched

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))  # for bytes.translate(): A-Z become a-z
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct word shingles of ``text`` as sorted 64-bit hashes.

    A-Z are lower-cased. Fewer words than a shingle form one shingle; no words form none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    joined = one[: len(one) - width + 1]
    for i in range(1, width):
        joined = _mix(joined) + one[i : len(one) - width + 1 + i]
    joined = np.sort(_mix(joined + np.uint64(width)))
    return joined[np.append(True, joined[1:] != joined[:-1])]


# For each bin, the order in which it looks for a value in the others.
_OTHERS = np.argsort(_mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a non-empty set, empty bins filled from others."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(first, append=len(shingles)) > 0
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    for others in _OTHERS[:, :_TRIES], _OTHERS:
        asked = others[empty]
        answers = filled[asked]
        source[empty] = asked[np.arange(len(empty)), answers.argmax(axis=1)]
        empty = empty[~answers.any(axis=1)]
        if not len(empty):
            break
    return shingles[first[source]]


def _buckets(signatures: np.ndarray) -> np.ndarray:
    """One bucket number per band of each signature."""
    parts = signatures[:, : BANDS * ROWS].reshape(len(signatures), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] * _ODD[2]
    for i in range(ROWS):
        keys = _mix(keys + parts[:, :, i])
    return keys.view(np.int64)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """One bit per value of the set's signature, 64 to a number."""
    bits = _mix(signature(shingles) + np.arange(BINS, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8)).view(np.uint64)


def _most_unlike(percent: int) -> int:
    """How many bits may differ between two sets that share ``percent`` of their shingles: six deviations above the mean."""
    unlike = (1 - percent / 100) / 2
    return int(BINS * unlike + 6 * (BINS * unlike * (1 - unlike)) ** 0.5) + 1


def _signed(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, key_a, key_b, n_shingles, digest, buckets) per document.

    The keys identify the row and the digest its shingle set; documents without words have no buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, shingle)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                if len(found):
                    signatures.append(signature(found))
            keys = _buckets(np.array(signatures, np.uint64).reshape(-1, BINS))
            ends = np.cumsum([0, *(BANDS * (size > 0) for size in sizes)])
            buckets = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))
            columns = [*(batch.column(i) for i in range(3)), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), buckets]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key_a", "key_b", "n_shingles", "digest", "buckets"])

    texts = _keyed(docs)
    return texts.mapInArrow(run, "doc_id long, key_a long, key_b long, n_shingles long, digest binary, buckets array<long>")


def _keyed(docs: DataFrame) -> DataFrame:
    doc_id, text = docs["doc_id"].cast("bigint"), whole_text(docs)
    keys = row_key(doc_id, text)
    return docs.select(doc_id.alias("doc_id"), keys[0].alias("key_a"), keys[1].alias("key_b"), text.alias("text"))


def _stars(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), a < b, that tie the members of each bucket to a hub.

    Buckets are split by salt: members are tied to the hub of their part, and
    these hubs to one another. The hub is the smallest id, the same in all buckets that a group shares.
    """
    parts = members.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)))
    local = parts.groupBy("bucket", "salt").agg(F.min("id").alias("hub"))
    chief = local.groupBy("bucket").agg(F.min("hub").alias("a"))
    inner = parts.join(local, ["bucket", "salt"]).select(F.col("hub").alias("a"), F.col("id").alias("b"))
    outer = local.join(chief, "bucket").select("a", F.col("hub").alias("b"))
    return inner.union(outer).where("a < b").distinct()


def _each_salt() -> Column:
    return F.explode(F.lit(list(range(SALTS))).cast("array<long>")).alias("salt")


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of the buckets that ``links`` leave in several components, with ``root`` and the bucket's ``main`` one."""
    roots = connected_components(links)
    placed = members.join(roots, members["id"] == roots["node"], "left").select(
        "bucket", "id", F.coalesce(roots["root"], "id").alias("root"), F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("salt")
    )
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("main"), F.max("root").alias("other")).where("main <> other")
    return pin(placed.join(mixed.select("bucket", "main", _each_salt()), ["bucket", "salt"]))


def _full_sets(ids: DataFrame, sets: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """(id, shingles) of the sets with the given ``ids``, from the text of one of their documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, shingle).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "shingles": found})

    asked = light(pin(ids.distinct().join(sets.select("id", "key_a", "key_b"), "id")))
    texts = _keyed(docs).join(asked, ["key_a", "key_b"]).select("id", "text")
    return pin(texts.mapInPandas(run, "id long, shingles binary").dropDuplicates(["id"]))


def _compared(held: DataFrame, passing: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets, one held and one passing in the same ``block``, that are similar enough in full.

    Both have ``block``, ``id`` and ``root``. A task holds the sets of a block
    and lets the others pass by, so a set travels once per block and not once
    per pair. Sets of one root are not compared. Passing sets have ``partners``,
    the held ones to compare with, or null for all.
    """
    rows = held.withColumn("partners", F.lit(None).cast("array<long>")).withColumn("passes", F.lit(False))
    rows = rows.unionByName(passing.withColumn("passes", F.lit(True))).join(full, "id")
    rows = rows.repartition("block").sortWithinPartitions("block", "passes")
    most_unlike = _most_unlike(percent)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.block != current:
                    current, places, ids, roots, sets, seen = row.block, {}, [], [], [], None
                other = np.frombuffer(row.shingles, np.uint64)
                if not row.passes:
                    places[row.id] = len(ids)
                    ids.append(row.id)
                    roots.append(row.root)
                    sets.append(other)
                    continue
                if row.partners is not None:
                    chosen = [places[a] for a in row.partners.tolist()]
                else:
                    seen = seen or (np.array(roots), np.array([len(x) for x in sets]), np.array([_bits(x) for x in sets]))
                    near = np.minimum(seen[1], len(other)) * 100 >= np.maximum(seen[1], len(other)) * percent
                    near &= np.bitwise_count(seen[2] ^ _bits(other)).sum(axis=1) <= most_unlike
                    chosen = np.flatnonzero(near & (seen[0] != row.root)).tolist()
                for i in chosen:
                    common = int(np.count_nonzero(other.take(np.searchsorted(other, sets[i]), mode="clip") == sets[i]))
                    if 100 * common >= percent * (len(sets[i]) + len(other) - common):
                        out.append((ids[i], row.id))
            yield pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return pin(rows.select("block", "id", "root", "partners", "passes", "shingles").mapInPandas(run, "a long, b long"))


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; ``a`` may be the hub of many."""
    block = F.col("a").alias("block")
    held = pairs.select(block, F.col("a").alias("id"), F.col("a").alias("root")).distinct()
    passing = pairs.select(block, F.col("b").alias("id"), F.col("b").alias("root"), F.array("a").alias("partners"))
    return _compared(held, passing, full, percent)


def _strangers(apart: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that share a bucket but no component.

    Around each ``main`` component, the sets outside it are dealt into blocks,
    and all sets of its buckets pass every block.
    """
    around = pin(apart.select("main", "id", "root").distinct())
    outside = around.where("root <> main")
    parts = outside.groupBy("main").agg((1 + F.floor(F.count(F.lit(1)) / _HELD_SETS)).alias("parts"))
    parts = light(pin(parts))
    held = outside.join(parts, "main").select(F.xxhash64("main", F.pmod(F.xxhash64("id"), "parts")).alias("block"), "id", "root")
    every = around.join(parts, "main").select("main", "id", "root", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    passing = every.select(F.xxhash64("main", "part").alias("block"), "id", "root", F.lit(None).cast("array<long>").alias("partners"))
    return _compared(held, passing, full, percent)


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that can be
    reached over links) and kept (whether that is the document itself). Two
    documents are linked if their sets share at least ``percent`` of all their
    shingles. Null texts count as empty; documents without words are linked
    with nothing, not even each other. Rows without a doc_id get the group of
    their text, or null where no member has an id. One row per input row; an
    empty table gives an empty result.
    """
    rows = pin(_signed(docs, shingle))
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("key_a", "key_b")).alias("key"), F.first("buckets").alias("buckets"),
        F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"),
    )
    sets = pin(sets.select(F.monotonically_increasing_id().alias("id"), "*", "key.*").drop("key"))
    members = sets.select("id", F.explode("buckets").alias("bucket"))

    # Most buckets have one member and most others two, which the smallest and largest id tell.
    shared = members.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count(F.lit(1)).alias("size"))
    shared = pin(shared.where("size > 1"))
    crowded = pin(members.join(light(shared.where("size > 2").select("bucket")), "bucket"))
    pairs = pin(shared.where("size = 2").select("a", "b").union(_stars(crowded)).distinct())

    full = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), sets, docs, shingle)
    links = _confirmed(pairs, full, percent)
    links = links.union(_strangers(_apart(crowded, links), full, percent))

    roots = connected_components(links)
    grouped = pin(sets.join(roots, sets["id"] == roots["node"], "left").select(
        "digest", "first_doc", "copies", F.coalesce("root", "id").alias("family")
    ))
    families = grouped.groupBy("family").agg(F.min("first_doc").alias("component_id"), F.count(F.lit(1)).alias("size"))
    of_set = attach(grouped, families, "family", "size").select("digest", "component_id", "copies")
    some = attach(rows.where("n_shingles > 0"), of_set, "digest", "copies").select("doc_id", "n_shingles", "component_id")
    none = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return some.union(none).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near duplicates among all stored documents, by shared word pairs."""
    return similar_documents(documents(spark, root))
