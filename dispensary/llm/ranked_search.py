"""The best documents for each query by BM25, found by blocks of similar documents.

Documents are indexed in shards. In a shard, the documents that hold a word are
cut into blocks of similar ones, and each block knows the highest weight that any
of its documents gives to each word. These summaries bound the score of every
document in the block, and a block is read only if its bound reaches the tenth
best score found so far. A task carries that score from shard to shard. Nothing
is skipped on an estimate, so the result is exact.

Scores are whole numbers, the same on every machine and in any order of adding.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.llm.common import LETTERS, documents, pin, whole_text

TOP = 10

_QUERY_CHARS = 2_000_000  # query text that a task holds at a time
_SHARD_TEXTS, _SHARD_WORDS = 4_000, 2_000_000
_BLOCK = 32
_DIMENSIONS = 16

RANKED_PASSAGES_SQL = r"""
WITH lowered AS (
    SELECT 'd' AS kind, doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
    UNION ALL
    SELECT 'q', item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FROM benchmark
), words AS (
    SELECT kind, id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM lowered
), counts AS (
    SELECT kind, id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (
    SELECT id, sum(tf)::BIGINT AS n FROM counts WHERE kind = 'd' GROUP BY id
), corpus AS (
    SELECT count(*) AS documents, sum(n)::BIGINT AS words FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, corpus WHERE kind = 'd' GROUP BY term
), scores AS (
    SELECT q.id AS item_id, d.id AS doc_id,
           sum(q.tf * w * ((1000000000 * d.tf) // (1000 * d.tf + 8 * (25 + (75 * n * documents) // words))))::BIGINT AS score
    FROM counts q JOIN counts d ON d.term = q.term AND d.kind = 'd' AND q.kind = 'q'
    JOIN weights ON weights.term = q.term JOIN lengths ON lengths.id = d.id, corpus
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def terms(text: str) -> list[bytes]:
    """The words that are indexed: ASCII letters in lower case, without ASCII punctuation."""
    return text.encode("utf-8", "replace").translate(LETTERS).split()


def _indexed(texts: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Shards of documents with the words of ``vocabulary`` that each holds.

    ``ids`` and ``lengths`` have one number per document, ``held`` how many
    different words it shares with the vocabulary, ``term`` and ``count`` those
    words. ``texts`` and ``words`` count the documents that have words, and all their words.
    """

    def shard(ids: list[int], found: list[np.ndarray]) -> pd.DataFrame:
        lengths = np.array([len(f) for f in found], np.int64)
        keys = np.concatenate(found) + np.repeat(np.arange(len(ids)), lengths) * (len(vocabulary) + 1)
        keys, count = np.unique(keys, return_counts=True)
        doc, term = np.divmod(keys, len(vocabulary) + 1)
        known = term < len(vocabulary)
        held = np.bincount(doc[known], minlength=len(ids))
        columns = {"ids": ids, "lengths": lengths, "held": held, "term": term[known], "count": count[known]}
        sizes = {"ids": "<i8", "lengths": "<i8"}
        packed = {name: [np.asarray(values).astype(sizes.get(name, "<u4")).tobytes()] for name, values in columns.items()}
        return pd.DataFrame({"texts": [int((lengths > 0).sum())], "words": [int(lengths.sum())], **packed})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                ids.append(doc_id)
                found.append(np.fromiter(map(vocabulary.get, words, repeat(len(vocabulary))), np.int64, len(words)))
                size += len(words)
                if len(ids) >= _SHARD_TEXTS or size >= _SHARD_WORDS:
                    yield shard(ids, found)
                    ids, found, size = [], [], 0
        if ids:
            yield shard(ids, found)

    return texts.mapInPandas(run, "texts long, words long, ids binary, lengths binary, held binary, term binary, count binary")


def _holders(shards: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` words of the vocabulary."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for term in batch["term"]:
                total += np.bincount(np.frombuffer(term, "<u4"), minlength=size)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"term": some, "n": total[some]})

    out = np.zeros(size, np.int64)
    for term, n in shards.select("term").mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def blocks_of_similar(points: np.ndarray, size: int = _BLOCK) -> list[np.ndarray]:
    """Row numbers of ``points`` in blocks of at most ``size``, halved along the widest dimension until they fit."""
    waiting, out = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            out.append(rows)
            continue
        inside = points[rows]
        widest = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
        order = np.argsort(inside[:, widest], kind="stable")
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return out


class Shard:
    """A shard of documents as weights per word, with blocks made for the words that queries need.

    ``starts`` says where the ``term`` and ``weight`` entries of each document begin.
    """

    def __init__(self, ids: np.ndarray, held: np.ndarray, term: np.ndarray, weight: np.ndarray, size: int, block: int = _BLOCK):
        self.ids, self.held, self.term, self.weight, self.block = ids, held, term, weight, block
        self.starts = np.cumsum(held) - held
        doc = np.repeat(np.arange(len(ids)), held)
        order = np.argsort(term, kind="stable")
        self.doc_of, self.lists = doc[order], np.searchsorted(term[order], np.arange(size + 1))
        self.most = np.zeros(size, np.int64)
        np.maximum.at(self.most, term, weight)
        # Documents as points in a few dimensions, each word adding to or taking from one of them.
        place = doc * _DIMENSIONS + term % _DIMENSIONS
        sign = 1 - 2 * (term // _DIMENSIONS % 2)
        self.points = np.bincount(place, weight * sign, len(ids) * _DIMENSIONS).reshape(len(ids), _DIMENSIONS)
        self.blocked: dict[int, tuple] = {}
        self.compared = 0

    def _entries(self, docs: np.ndarray) -> np.ndarray:
        """Where the entries of ``docs`` are, one document after the other."""
        held = self.held[docs]
        return np.repeat(self.starts[docs] - np.cumsum(held) + held, held) + np.arange(held.sum())

    def blocks(self, term: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The documents with ``term`` in blocks, and the highest weight per (word, block), as sorted keys and values."""
        if term not in self.blocked:
            docs = self.doc_of[self.lists[term] : self.lists[term + 1]]
            blocks = [docs[rows] for rows in blocks_of_similar(self.points[docs], self.block)]
            at = self._entries(np.concatenate(blocks))
            number = np.repeat(np.arange(len(blocks)), [self.held[b].sum() for b in blocks])
            keys = self.term[at] * len(blocks) + number
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            self.blocked[term] = blocks, keys[first], np.maximum.reduceat(self.weight[at][order], first)
        return self.blocked[term]

    def search(self, asked: np.ndarray, times: np.ndarray, best: list[tuple[int, int]], top: int) -> None:
        """Update ``best``, a heap of (score, -doc_id), for a query with the words ``asked``, each so many times."""
        most = self.most[asked] * times
        order = np.argsort(-most, kind="stable")
        order = order[most[order] > 0]
        left = np.cumsum(most[order][::-1])[::-1]  # no document without the words before this one scores more
        wanted = np.zeros(len(self.most), np.int64)
        wanted[asked] = times
        seen = np.zeros(len(self.ids), bool)
        for term, rest in zip(asked[order].tolist(), left.tolist()):
            if len(best) == top and rest < best[0][0]:
                return
            blocks, keys, highest = self.blocks(term)
            lows, highs = (np.searchsorted(keys, (asked + i) * len(blocks)) for i in (0, 1))
            size = highs - lows
            at = np.repeat(lows - np.cumsum(size) + size, size) + np.arange(size.sum())
            bounds = np.zeros(len(blocks), np.int64)
            np.add.at(bounds, keys[at] % len(blocks), highest[at] * np.repeat(times, size))
            for number in np.argsort(-bounds, kind="stable").tolist():
                if len(best) == top and bounds[number] < best[0][0]:
                    break
                docs = blocks[number][~seen[blocks[number]]]
                if not len(docs):
                    continue
                seen[docs] = True
                self.compared += len(docs)
                at = self._entries(docs)
                held = self.held[docs]
                scores = np.add.reduceat(wanted[self.term[at]] * self.weight[at], np.cumsum(held) - held)
                for score, doc_id in zip(scores.tolist(), self.ids[docs].tolist()):
                    if score > 0 and len(best) < top:
                        heapq.heappush(best, (score, -doc_id))
                    elif score > 0 and (score, -doc_id) > best[0]:
                        heapq.heapreplace(best, (score, -doc_id))


def _found(texts: DataFrame, queries: list[tuple[int, str]], top: int) -> DataFrame:
    """(number, doc_id, score): each task's best documents for each of the numbered ``queries``."""
    counts = [Counter(terms(text)) for _, text in queries]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    asked = [
        (number, np.array([vocabulary[t] for t in count], np.int64), np.array([*count.values()], np.int64))
        for (number, _), count in zip(queries, counts)
        if count
    ]
    shards = pin(_indexed(texts, vocabulary))
    total, words = shards.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    rarity = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in _holders(shards, len(vocabulary)).tolist()], np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[int, int]]] = {number: [] for number, _, _ in asked}
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, lengths = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.lengths, "<i8")
                held, term, count = (np.frombuffer(x, "<u4").astype(np.int64) for x in (row.held, row.term, row.count_))
                damping = np.repeat(25 + 75 * lengths * total // max(1, words), held)
                weight = rarity[term] * (1_000_000_000 * count // (1000 * count + 8 * damping))
                shard = Shard(ids, held, term, weight, len(vocabulary))
                for number, query, times in asked:
                    shard.search(query, times, best[number], top)
        rows = [(number, -doc_id, score) for number, heap in best.items() for score, doc_id in heap]
        yield pd.DataFrame(rows, columns=["number", "doc_id", "score"]).astype("int64")

    return shards.withColumnRenamed("count", "count_").mapInPandas(run, "number long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each query: item_id, rank, doc_id and score.

    ``queries`` has item_id and text; equal rows count once. Documents with
    equal scores rank by smaller doc_id. Documents without a doc_id are left
    out, null texts have no words, and a query finds only documents that share
    a word with it. Queries are taken in blocks of bounded size.
    """
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), whole_text(docs).alias("text")).where("doc_id IS NOT NULL")
    asked = queries.select(queries["item_id"].cast("bigint").alias("item_id"), whole_text(queries).alias("text")).distinct()
    asked = pin(asked.select(F.monotonically_increasing_id().alias("number"), "*"))
    parts = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // _QUERY_CHARS
    found = None
    for part in range(parts):
        block = asked.where(F.pmod(F.xxhash64("number"), F.lit(parts)) == part).select("number", "text").collect()
        rows = _found(texts, [tuple(row) for row in block], top)
        found = rows if found is None else found.union(rows)
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def rank_passages(spark: SparkSession, root: str) -> DataFrame:
    """For each stored benchmark item, the stored documents that match it best."""
    return ranked_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
