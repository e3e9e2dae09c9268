"""The best documents for each of a set of items, by the terms that they share.

A document's score for an item is the inner product of the item's term counts and
the document's term impacts, in whole numbers.  The search works by vector length:
documents are dealt into buckets from the longest impact vector to the shortest,
and each item knows the score that its best documents so far reach.  Where the
product of lengths (Cauchy-Schwarz) can't reach it, a bucket is passed over for
the item.  Inside a bucket the item's heaviest terms are multiplied out and only
the rest is bounded by its length; what may still reach the score is scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.llm.batches import read_table, slices, texts
from tabstat.sources.snapshots import work_location

# ASCII letters and digits, and all other characters, make terms; only A-Z is lowered.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_PIECE = 4_000_000  # bytes of a text that are split at a time
ITEM_CHARS = 5_000_000  # characters of items that are searched for at a time
SEEDS = 2_000  # longest vectors, which give the first scores to reach
TILE = 4_096  # vectors of a bucket
FOCUS = 8  # terms of an item that are multiplied out in a bucket


def count_terms(text: str) -> Counter:
    """Occurrences of each term (as UTF-8 bytes) in a text of any length."""
    data, start, counts = text.encode().translate(_TABLE), 0, Counter()
    while start < len(data):
        end = data.find(b" ", start + _PIECE)
        end = len(data) if end < 0 else end
        counts.update(data[start:end].split())
        start = end
    return counts


@dataclass
class Items:
    """Items in the terms of their own vocabulary: per item, term numbers and counts."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Items:
        found = [count_terms(text) for _, text in rows]
        words = {w: i for i, w in enumerate(dict.fromkeys(w for f in found for w in f))}
        return cls([i for i, _ in rows], words, [np.array([words[w] for w in f], np.int64) for f in found], [np.array(list(f.values()), np.int64) for f in found])


def _index(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number ``n``, and how often it has those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                n, terms, counts = [], [], []
                for text in texts(part, text_col):
                    found = count_terms(text)
                    known = [(vocabulary[w], k) for w, k in found.items() if w in vocabulary]
                    n.append(found.total())
                    terms.append([t for t, _ in known])
                    counts.append([k for _, k in known])
                columns = [part.column(id_col), pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"]).filter(pa.array([k > 0 for k in n]))

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n long, terms array<int>, counts array<long>")


def _impacts(documents: int, total: int, weights: np.ndarray) -> Callable:
    """Per document: ``impacts`` of its terms before their weights, and the vector's ``length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            sizes = np.diff(terms.offsets.to_numpy())
            long = 75 + 25 * batch.column("n").to_numpy() * documents // total
            tf = counts.flatten().to_numpy()
            impacts = 10**9 * tf // (1000 * tf + 12 * np.repeat(long, sizes))
            squares = np.concatenate([[0.0], np.cumsum(weights[terms.flatten().to_numpy()] * impacts.astype(float) ** 2)])
            ends = np.cumsum(sizes)
            length = np.sqrt(np.maximum(squares[ends] - squares[ends - sizes], 0))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            out = [batch.column("id"), pa.array(length), pa.ListArray.from_arrays(offsets, terms.flatten()), pa.ListArray.from_arrays(offsets, pa.array(impacts, pa.int32()))]
            yield pa.RecordBatch.from_arrays(out, ["id", "length", "terms", "impacts"])

    return run


class _Bucket:
    """Impact vectors by term, to look up an item's terms, and by document, to score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        terms, impacts = batch.column("terms"), batch.column("impacts")
        self.weights = weights
        self.sizes = np.diff(terms.offsets.to_numpy())
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms, self.impacts = terms.flatten().to_numpy(), impacts.flatten().to_numpy().astype(np.int64)
        self.length = batch.column("length").to_numpy()
        order = np.argsort(self.terms, kind="stable")
        self.by_term = np.repeat(np.arange(len(self.sizes)), self.sizes)[order], self.impacts[order]
        self.bounds = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))

    def may_reach(self, terms: np.ndarray, counts: np.ndarray, least: float) -> np.ndarray:
        """Documents whose score for the item can be ``least`` or more."""
        heavy = counts * np.sqrt(self.weights[terms])
        order = np.argsort(-heavy)
        rest = math.sqrt(float((heavy[order[FOCUS:]] ** 2).sum()))
        known, squares = np.zeros(len(self.sizes)), np.zeros(len(self.sizes))
        for i in order[:FOCUS]:
            cut = slice(self.bounds[terms[i]], self.bounds[terms[i] + 1])
            rows, part = self.by_term[0][cut], self.by_term[1][cut] * math.sqrt(self.weights[terms[i]])
            known[rows] += heavy[i] * part
            squares[rows] += part * part
        # A little more than the bound, as it is a rounded number.
        bound = known + rest * np.sqrt(np.maximum(self.length**2 * (1 + 1e-9) - squares, 0))
        return np.flatnonzero(bound * (1 + 1e-9) >= least)

    def scores(self, rows: np.ndarray, worth: np.ndarray) -> np.ndarray:
        """Exact scores of some documents; ``worth`` is the item's count times weight of each term."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(ends[-1])
        return np.add.reduceat(worth[self.terms[at]] * self.impacts[at], ends - sizes)


def _search(items: Items, weights: np.ndarray, k: int, reach: np.ndarray) -> Callable:
    """The ``k`` best documents of a partition for each item, from vectors that come longest first.

    Documents below ``reach``, the score that k documents are known to have, are left out.
    """
    lengths = np.array([math.sqrt(float((c**2 * weights[t]).sum())) for t, c in zip(items.terms, items.counts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.maximum(reach, 1).astype(np.int64)
        best: dict[int, tuple[np.ndarray, list]] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                longest = part.column("length")[0].as_py()
                wanted = np.flatnonzero(lengths * longest * (1 + 1e-9) >= least)
                if len(wanted) == 0:
                    continue
                bucket, ids = _Bucket(part, weights), part.column("id").to_pylist()
                worth = np.zeros(len(weights), np.int64)
                for i in wanted:
                    terms, counts = items.terms[i], items.counts[i]
                    rows = bucket.may_reach(terms, counts, least[i])
                    if len(rows) == 0:
                        continue
                    worth[terms] = counts * weights[terms]
                    scores = bucket.scores(rows, worth)
                    worth[terms] = 0
                    enough = scores >= least[i]
                    old = best.get(i, (np.zeros(0, np.int64), []))
                    found = sorted([*zip((-old[0]).tolist(), old[1]), *zip((-scores[enough]).tolist(), [ids[r] for r in rows[enough]])], key=lambda x: (x[0], x[1] is not None, x[1]))[:k]
                    best[i] = np.array([-s for s, _ in found], np.int64), [d for _, d in found]
                    if len(found) == k:
                        least[i] = max(least[i], -found[-1][0])
        if best:
            kind = batch.schema.field("id").type
            rows = [(i, d, s) for i, (scores, ids) in best.items() for s, d in zip(scores.tolist(), ids)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], kind), pa.array([r[2] for r in rows], pa.int64())], ["item", "id", "score"])

    return run


def _rank(docs: DataFrame, items: Items, item_kind: str, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()

    def stored(df: DataFrame, name: str) -> DataFrame:
        place = work_location(spark, name)
        df.write.parquet(place)
        return spark.read.parquet(place)

    index = stored(_index(docs, id_col, text_col, items.vocabulary), "term-counts")
    documents, total = index.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(max(1, len(items.vocabulary)), np.int64)
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))

    vectors = index.mapInArrow(_impacts(documents, total or 1, weights), f"id {kind}, length double, terms array<int>, impacts array<int>").where("length > 0")
    # Ids part the vectors of equal length, of which copies can make very many.
    vectors = stored(vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length")), "impact-vectors")
    result = f"item int, id {kind}, score long"
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_first())
    best = lambda df, reach: df.mapInArrow(_search(items, weights, k, reach), result).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    reach = np.zeros(len(items.ids), np.int64)
    for item, score in best(vectors.orderBy(F.desc("length")).limit(SEEDS), reach).where(F.col("rank") == k).select("item", "score").collect():
        reach[item] = score
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {item_kind}")
    return best(vectors, reach).join(F.broadcast(names), "item").select("item_id", "rank", F.col("id").alias(id_col), "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents for each item, of those with a score above 0.

    Returns ``item_id``, ``rank`` from 1, ``id_col`` and ``score``.  Equal scores are
    ranked by ascending id, NULL first.  A term's weight is
    floor(1000 ln((2N + 2) / (2 df + 1))), its impact 10^9 tf / (1000 tf + 12 m) with
    m = 75 + 25 n N / L, rounded down: N documents with terms, L terms in all, n in
    the document; df documents have the term, this one tf times.

    NULL texts have no terms.  Repeated documents are ranked one by one; the
    different texts of an item id are searched for together.  Other columns are
    left out.  Without items or documents the result is empty.  Items are searched
    for in blocks of ``ITEM_CHARS`` characters; each block reads all documents.
    """
    kind = items.schema[item_col].dataType.simpleString()
    joined = items.groupBy(F.col(item_col).alias("id")).agg(F.array_join(F.array_sort(F.collect_set(item_text_col)), " ").alias("text"))
    found, block, size = [], [], 0
    for row in joined.toLocalIterator():
        block.append((row.id, row.text))
        size += len(row.text)
        if size >= ITEM_CHARS:
            found.append(_rank(docs, Items.of(block), kind, k, id_col, text_col))
            block, size = [], 0
    if block or not found:
        found.append(_rank(docs, Items.of(block), kind, k, id_col, text_col))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def item_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that are closest to each benchmark item, over all documents."""
    return rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
