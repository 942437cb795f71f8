"""Ranked lexical search: the best documents for each of many queries, by exact integer scores.

A document is a vector of impacts, one for each term it shares with the queries; a query is a vector of term
weights, and a score is their inner product. Few documents can be among the best for a query, and lengths tell
most of the others apart. Each task orders its vectors by length and cuts them into buckets:

* By the Cauchy-Schwarz inequality, no score exceeds the product of both lengths. A query skips a bucket whose
  longest vector can't reach the worst of the best scores found so far.
* Inside a bucket, a query looks at its few heaviest terms. Their share of a score is exact, and the inequality
  bounds the rest, so most documents drop out here.
* What is left gets its exact score from whole numbers.

The best of all tasks are ranked together. Queries are taken in blocks of a bounded number of terms, so what goes to
every task has a fixed size; each block reads the documents once.

Terms are compared by 64-bit hashes. Null texts have no terms. Documents without an id take part and come last among
equals; repeated rows are ranked one by one. Queries that repeat an id and a text count once. Texts of any length are
read whole. Empty tables give an empty result, and other columns of the tables don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topomend.llm.batches import list_column, text_bytes, text_slices, word_hashes, word_spans
from topomend.session import cut_lineage, new_work_dir

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: About so many terms of queries go to every task at a time.
BLOCK_TERMS = 500_000
#: Vectors in a bucket.
BUCKET = 1024
#: So many of a query's heaviest terms bound a score inside a bucket.
FOCUS = 4


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in a row, and the text number of each."""
    raw, offsets = text_bytes(texts)
    starts, ends, row = word_spans(raw, offsets, SEPARATORS)
    return word_hashes(raw, starts, ends).view(np.int64), row


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each query's text by its distinct terms."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            terms, row = term_hashes(batch["text"])
            pairs = np.unique(np.stack([row, terms]), axis=1) if len(row) else np.zeros((2, 0), np.int64)
            sizes = np.bincount(pairs[0], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["number"], list_column(pairs[1], sizes)], names=["number", "terms"])


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then its distinct terms of a sorted vocabulary: how many, which, how often."""
    terms, row = term_hashes(texts)
    length = np.bincount(row, minlength=len(texts))
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[at] == terms
    pairs, seen = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
    return length, np.bincount(pairs // len(vocabulary), minlength=len(texts)), pairs % len(vocabulary), seen


@dataclass
class Query:
    """A query's terms from the heaviest down, their weights, and the best (-score, without id, id) so far."""

    terms: np.ndarray
    weights: np.ndarray
    best: list[tuple[int, bool, int]] = field(default_factory=list)

    def __post_init__(self):
        squares = self.weights.astype(float) ** 2
        self.length = math.sqrt(squares.sum())
        self.rest = math.sqrt(squares[FOCUS:].sum())


class Bucket:
    """Impact vectors of documents, one after another, also ordered by term."""

    def __init__(self, ids: list[int | None], sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.sizes, self.terms, self.impacts = ids, sizes, terms, impacts
        self.first = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.squares = np.bincount(row, weights=impacts.astype(float) ** 2, minlength=len(sizes))
        order = np.argsort(terms, kind="stable")
        self.by_term, self.row_of, self.impact_of = terms[order], row[order], impacts[order]

    def candidates(self, query: Query, least: float) -> np.ndarray:
        """Documents whose score may be ``least`` or more."""
        known, left = np.zeros(len(self.ids)), self.squares.copy()
        for term, weight in zip(query.terms[:FOCUS], query.weights[:FOCUS]):
            a, b = np.searchsorted(self.by_term, (term, term + 1))
            known[self.row_of[a:b]] += weight * self.impact_of[a:b]
            left[self.row_of[a:b]] -= self.impact_of[a:b].astype(float) ** 2
        return np.flatnonzero((known + query.rest * np.sqrt(np.maximum(left, 0))) * (1 + 1e-9) >= least)

    def scores(self, rows: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, from the weight of every term."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        at = np.repeat(self.first[rows] - (ends - sizes), sizes) + np.arange(sizes.sum())
        sums = np.concatenate([[0], np.cumsum(weight_of[self.terms[at]] * self.impacts[at])])
        return sums[ends] - sums[ends - sizes]


def search_bucket(bucket: Bucket, queries: list[Query], top: int, weight_of: np.ndarray) -> None:
    """Update the best documents of every query; ``weight_of`` is a vector of zeros, one for each term."""
    longest = math.sqrt(bucket.squares.max(initial=0))
    for query in queries:
        least = -query.best[-1][0] if len(query.best) == top else 1
        if query.length * longest * (1 + 1e-9) < least:
            continue
        rows = bucket.candidates(query, least)
        if not len(rows):
            continue
        weight_of[query.terms] = query.weights
        scores = bucket.scores(rows, weight_of)
        weight_of[query.terms] = 0
        good = scores >= least
        found = [(-s, bucket.ids[r] is None, bucket.ids[r] or 0) for r, s in zip(rows[good].tolist(), scores[good].tolist())]
        query.best = sorted(query.best + found)[:top]


def _best_in_block(docs: DataFrame, block: list, top: int) -> DataFrame:
    """(number, doc_id, score) with at least the ``top`` documents of each query of a block."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "search")
    vocabulary = np.unique(np.concatenate([np.asarray(q["terms"], dtype=np.int64) for q in block]))
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                length, sizes, terms, seen = term_counts(batch["text"], shared.value)
                rows = pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(length), list_column(terms.astype(np.int32), sizes),
                     list_column(seen.astype(np.int32), sizes)], names=["doc_id", "n_terms", "terms", "seen"])
                yield rows.filter(pa.array(length > 0))

    docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, seen array<int>").write.parquet(f"{work}/terms")
    vectors = spark.read.parquet(f"{work}/terms")
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    queries = []
    for q in block:
        at = np.searchsorted(vocabulary, np.asarray(q["terms"], dtype=np.int64))
        queries.append((q["number"], at[np.argsort(-weights[at], kind="stable")]))
    model = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = model.value
        asked = [Query(at, weights[at]) for _, at in queries]
        weight_of = np.zeros(len(weights), dtype=np.int64)
        for batch in batches:
            terms, sizes = batch["terms"].flatten().to_numpy().astype(np.int64), pc.list_value_length(batch["terms"]).to_numpy()
            seen = batch["seen"].flatten().to_numpy().astype(np.int64)
            norm = np.array([10 + 90 * n * n_docs // n_terms for n in batch["n_terms"].to_pylist()], dtype=np.int64)
            impacts = 1_000_000_000 * seen // (1000 * seen + 8 * np.repeat(norm, sizes))
            row = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(-np.bincount(row, weights=impacts.astype(float) ** 2, minlength=len(sizes)), kind="stable")
            first, ids = np.cumsum(sizes) - sizes, batch["doc_id"].to_pylist()
            for start in range(0, len(order), BUCKET):
                rows = order[start:start + BUCKET]
                at = np.concatenate([np.arange(first[r], first[r] + sizes[r]) for r in rows])
                search_bucket(Bucket([ids[r] for r in rows], sizes[rows], terms[at], impacts[at]), asked, top, weight_of)
        rows = [(number, None if unnamed else i, -s) for (number, _), q in zip(queries, asked) for s, unnamed, i in q.best]
        yield pa.RecordBatch.from_pylist([dict(zip(("number", "doc_id", "score"), r)) for r in rows], schema=pa.schema(
            [("number", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    return vectors.mapInArrow(search, "number long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Only documents with a score above 0 are ranked; equal scores go by ascending doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = cut_lineage(queries.select("item_id", "text").distinct().withColumn("number", F.monotonically_increasing_id()))
    terms = cut_lineage(asked.select("number", "text").mapInArrow(_query_terms, "number long, terms array<long>").filter("size(terms) > 0"))
    blocks = -(-(terms.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
    found = docs.sparkSession.createDataFrame([], "number long, doc_id long, score long")
    for b in range(blocks):
        block = terms.filter(F.pmod(F.xxhash64("number"), F.lit(blocks)) == b).collect()
        if block:
            found = found.unionByName(_best_in_block(docs, block, top))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top) \
        .join(asked.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
