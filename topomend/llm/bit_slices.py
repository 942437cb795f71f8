"""Exact top-k search by inner product, on a bit-sliced index.

Vector components become integers, ``floor(scale * x)``. The index holds, for a tile of vectors, one bitmap per
dimension and binary digit. The scores of many queries against a whole tile are then sums of bitmaps, added with
the logic of a carry-save adder, and come out as bitmaps too: one per digit of the score. The best k are read
from the most significant digit downward; rows that tie at the boundary are taken by least id.

Tiles and blocks of queries meet by an equi-join on the tile, and every meeting returns k rows per query at most.

Vectors that are null, empty, or hold null or non-finite components take no part. All others do; the search fails, and
says why, where a component (``TOO_LARGE``) or a score is too large for whole numbers of 64 bits. A query
is compared with vectors of its own length. Rows without an id take no part. Rows that repeat an id are ranked one by one,
and never for a query of that id. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topomend.session import cut_lineage

SCALE = 1024
#: Components of this size and more don't fit into whole numbers of 64 bits once they are scaled and compared.
TOO_LARGE = float(1 << 52)
TILE_ROWS = 16_384
BLOCK_QUERIES = 128
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def slice_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps (dimension, digit, word) of the rows of ``values`` above each dimension's least, and those."""
    low = values.min(axis=0)
    above = (values - low).T
    digits = max(1, int(above.max()).bit_length())
    words = -(-len(values) // 64)
    bits = np.zeros((above.shape[0], digits, words * 64), dtype=np.uint8)
    bits[:, :, :len(values)] = above[:, None, :] >> np.arange(digits)[:, None] & 1
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64), low


def add_scores(slices: np.ndarray, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Digits of ``sum(abs(q) * v)`` as bitmaps (query, word), and what to add for the inner product above ``low``.

    Where q is negative, v is the complement of the row's value, so that no term is negative.
    """
    dims, digits, words = slices.shape
    pending: list[list[np.ndarray]] = [[] for _ in range(digits + 96)]

    def add(weight: int, bitmap: np.ndarray) -> None:
        while True:
            have = pending[weight]
            have.append(bitmap)
            if len(have) < 3:
                return
            a, b, c = have
            half = a ^ b
            pending[weight] = [half ^ c]
            bitmap, weight = (a & b) | (half & c), weight + 1

    size, negative = np.abs(queries), queries < 0
    for d in range(dims):
        flip = np.where(negative[:, d], ALL, np.uint64(0))[:, None]
        values = [slices[d, b] ^ flip for b in range(digits)]
        for i in range(int(size[:, d].max()).bit_length()):
            chosen = np.where(size[:, d] >> i & 1, ALL, np.uint64(0))[:, None]
            for b in range(digits):
                add(i + b, values[b] & chosen)
    out, carry = [], None
    for have in pending:
        terms = have + ([carry] if carry is not None else [])
        if len(terms) == 3:
            a, b, c = terms
            out.append(a ^ b ^ c)
            carry = (a & b) | ((a ^ b) & c)
        elif len(terms) == 2:
            out.append(terms[0] ^ terms[1])
            carry = terms[0] & terms[1]
        else:
            out.append(terms[0] if terms else np.zeros((len(queries), words), np.uint64))
            carry = None
    while len(out) > 1 and not out[-1].any():
        out.pop()
    return out, -(np.where(negative, size, 0).sum(axis=1) * ((1 << digits) - 1))


def top_rows(digits: list[np.ndarray], rows: np.ndarray, k: int) -> list[np.ndarray]:
    """Positions of the k highest scores of each query among ``rows`` (bitmaps); ties go to the first rows."""
    count = lambda bitmap: np.bitwise_count(bitmap).sum(axis=1)[:, None]
    sure, tied = np.zeros_like(rows), rows
    for digit in reversed(digits):
        more = sure | (tied & digit)
        many = count(more) > k
        sure, tied = np.where(many, sure, more), np.where(many, tied & digit, tied & ~digit)
    at = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return [np.concatenate([s := at(sure[q]), at(tied[q])[:k - len(s)]]) for q in range(len(rows))]


def search_tile(slices: np.ndarray, low: np.ndarray, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row id, score) of the best k rows of a tile for each query, its own row left out. ``ids`` ascend."""
    digits, correction = add_scores(slices, queries)
    rows = np.zeros((len(queries), slices.shape[2] * 64), dtype=np.uint8)
    rows[:, :len(ids)] = ids[None, :] != query_ids[:, None]
    best = top_rows(digits, np.packbits(rows, axis=1, bitorder="little").view(np.uint64), k)
    query = np.repeat(np.arange(len(queries)), [len(x) for x in best])
    at = np.concatenate(best)
    word, bit = at >> 6, (at & 63).astype(np.uint64)
    held = [((d[query, word] >> bit) & np.uint64(1)).astype(np.int64) for d in digits]
    # Whole numbers wrap round on the way, but end up right where the score itself fits.
    score = sum((h << i for i, h in enumerate(held[:64])), np.zeros(len(at), np.int64)) + (correction + queries @ low)[query]
    size = float((1 << slices.shape[1]) - 1)
    shift = queries.astype(float) @ low.astype(float) - size * np.where(queries < 0, np.abs(queries), 0).astype(float).sum(axis=1)
    about = sum((h * 2.0 ** i for i, h in enumerate(held)), shift[query])
    if (np.abs(about) >= 2.0 ** 63).any():
        row = int(np.argmax(np.abs(about)))
        raise OverflowError(f"the score of vectors {query_ids[query[row]]} and {ids[at[row]]} doesn't fit into 64 bits")
    return query_ids[query], ids[at], score


def _tiles(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids, ascending, and integer vectors, by vector length; ``limit``: rows at a time, else all."""
    ids, vectors = [], []
    for batch in batches:
        ids.append(batch["id"].to_numpy())
        vectors += batch["vector"].to_pylist()
    if not vectors:
        return
    ids, sizes = np.concatenate(ids), np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        at = at[np.argsort(ids[at], kind="stable")]
        for i in range(0, len(at), limit or len(at)):
            part = at[i:i + (limit or len(at))]
            yield ids[part], np.array([vectors[j] for j in part], dtype=np.int64)


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the highest inner product for each row with ``is_query``."""
    usable = F.size(vector) > 0
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = lambda x: F.when(F.abs(x) < TOO_LARGE, F.floor(x * SCALE)).otherwise(
        F.raise_error(F.concat(F.lit("a vector component is too large for whole scores: "), x.cast("string"))))
    rows = vectors.filter(F.col(key).isNotNull() & usable & fine).select(
        F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(vector, lambda x: whole(x.cast("double"))).alias("vector"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for ids, values in _tiles(batches, None):
            slices, low = slice_bits(values)
            yield pa.RecordBatch.from_pydict({
                "tile": [TaskContext.get().partitionId()], "size": [values.shape[1]], "digits": [slices.shape[1]],
                "ids": [ids.tobytes()], "low": [low.tobytes()], "slices": [slices.tobytes()]})

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, values in _tiles(batches, BLOCK_QUERIES):
            yield pa.RecordBatch.from_pydict({"size": [values.shape[1]], "query_ids": [ids.tobytes()],
                                              "queries": [values.tobytes()]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids = np.frombuffer(r["ids"], np.int64)
                slices = np.frombuffer(r["slices"], np.uint64).reshape(r["size"], r["digits"], -1)
                found = search_tile(slices, np.frombuffer(r["low"], np.int64), ids, np.frombuffer(r["query_ids"], np.int64),
                                    np.frombuffer(r["queries"], np.int64).reshape(-1, r["size"]), k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    tiles = max(1, -(-rows.count() // TILE_ROWS))
    indexed = cut_lineage(rows.select("id", "vector").repartition(tiles, "id").mapInArrow(
        index, "tile long, size long, digits long, ids binary, low binary, slices binary"))
    numbers = [r["tile"] for r in indexed.select("tile").distinct().collect()]
    asked = rows.filter("is_query").select("id", "vector")
    blocks = asked.repartition(max(1, -(-asked.count() // BLOCK_QUERIES)), "id").mapInArrow(
        block, "size long, query_ids binary, queries binary")
    pairs = blocks.withColumn("tile", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>"))) \
        .join(indexed, ["tile", "size"])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, "query_id long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
