"""Exact Jaccard join of documents on their word n-grams, in the metric space of sets.

The Jaccard distance of two sets is a metric. Almost all pairs of documents have a distance near 1 from each
other and from any pivot, so pivots alone can't tell regions apart. The join therefore first divides the
space, and uses pivots where documents are close:

1. Sets within distance r differ in at most ``r / (2 - r)`` of their summed sizes. N-grams are dealt by hash into
   more parts than that number, so that two such sets agree wholly in some parts. Documents with equal
   n-grams in a part meet in a cell. Empty parts say nothing, and there are enough parts for two sets to agree
   in a filled one too; only a set with very many empty parts goes to the cells of these. If two sets differ in d
   n-grams at most, the first part in which they agree, in an order by hash, is among the first d + 1 of both, so only
   these lead to cells. The number of parts
   depends on the size class; a document near the edge of its class is replicated to the next.
2. Within a cell, short sketches tell which documents differ too much to be linked. The others make up regions,
   over all cells, and no link leads out of a region. Each region has a pivot, the
   document nearest to what most of the region has in common. Exact distances to it link documents; the
   triangle inequality, applied to the differences from that centre, tells which of the others can still be
   close to each other. Those meet in smaller regions, with a pivot each, until a region is small enough to be
   compared as a whole, or its documents are linked or alone.

Equal sets count as one throughout, and cells hold ids, never texts. All links between different texts are
found, at least as a chain: a cell whose documents are linked already needs no further look.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topomend.llm.batches import list_column, mix, text_bytes, text_slices, word_hashes, word_spans
from topomend.llm.components import connected_components
from topomend.llm.name_filter import filter_of, may_be_in
from topomend.session import cut_lineage, new_work_dir

#: Each size class reaches to this times its least size.
CLASS = 1.6
#: One part in so many is there to make up for empty ones.
SPARE = 5
#: A region of so many different sets or fewer isn't divided further but compared in one task.
LEAF = 3072
#: The longest sketch, in words of 64 bits. Sketches of sets with far more n-grams than bits can't tell them apart.
SKETCH = 64


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, sorted and in a row, and the number of each text.

    A text with fewer words than ``words`` has one n-gram of them all; one without words has none.
    """
    raw, offsets = text_bytes(texts)
    starts, ends, doc = word_spans(raw, offsets)
    h = word_hashes(raw, starts, ends)
    size = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(size) - size
    count = np.where(size >= words, size - words + 1, np.minimum(size, 1))
    row = np.repeat(np.arange(len(texts)), count)
    at = first[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
    gram = np.full(len(row), 17, dtype=np.uint64)
    for i in range(words):
        there = i < size[row]
        gram[there] = mix(gram[there] * np.uint64(0x9E3779B97F4A7C15) + h[np.minimum(at + i, len(h) - 1)[there]])
    order = np.lexsort((gram, row))
    gram, row = gram[order], row[order]
    new = np.ones(len(gram), dtype=bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    return gram[new], np.bincount(row[new], minlength=len(texts))


def set_ids(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, from its members and size."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def size_classes(least: Fraction) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The least set size of each class, in how many n-grams two linked sets of it can differ, and its parts."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS)))
    # Class k compares sets of which the smaller lies in [starts[k], starts[k + 1]).
    r = 1 - least
    apart = np.array([int((top - 1 + int((top - 1) / least)) * r / (2 - r)) for top in starts[1:]], dtype=np.int64)
    return np.array(starts, dtype=np.int64), apart, apart + apart // SPARE + 2


def cells(grams: np.ndarray, sizes: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Names of the cells of each set, in a row, and their number for each set."""
    starts, apart, parts = size_classes(least)
    # A set of this size differs from a linked one in so many n-grams at most.
    reach = np.floor(sizes * float((1 + 1 / least) * (1 - least) / (1 + least)) + 1e-6).astype(np.int64)
    own = np.searchsorted(starts, sizes, side="right") - 1
    # Also the class below, if a set of that class can be close enough.
    reaches = (own > 0) & (sizes * float(least) <= starts[own] - 1 + 1e-6)
    names, rows = [], []
    doc = np.repeat(np.arange(len(sizes)), sizes)
    for level, takes in ((own, sizes > 0), (own - 1, reaches & (sizes > 0))):
        m = np.where(takes, parts[np.maximum(level, 0)], 0)
        first = np.cumsum(m) - m
        part = np.zeros(int(m.sum()), dtype=np.uint64)
        used = takes[doc]
        d, g = doc[used], grams[used]
        np.add.at(part, first[d] + (mix(g) % m[d].astype(np.uint64)).astype(np.int64), mix(g ^ np.uint64(0xABCDEF)))
        row = np.repeat(np.arange(len(sizes)), m)
        index = (np.arange(len(row)) - first[row]).astype(np.uint64)
        filled = part != 0
        empty = m - np.bincount(row[filled], minlength=len(sizes))
        name = mix(part + mix(index * np.uint64(4096) + level[row].astype(np.uint64)))
        most = np.minimum(reach, apart[np.maximum(level, 0)])
        # Where agreeing parts outnumber a set's empty ones, two linked sets agree in a filled part.
        hollow = (m - most <= empty)[row]
        order = np.lexsort((name, ~filled, row))
        place = np.arange(len(row)) - first[row]
        told = order[hollow | (place <= most[row]) & filled[order]]
        names.append(name[told])
        rows.append(row[told])
    row = np.concatenate(rows)
    order = np.argsort(row, kind="stable")
    return np.concatenate(names)[order].view(np.int64), np.bincount(row, minlength=len(sizes))


def shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct rows (cell, set_id) of cells that hold several sets; rows come sorted."""
    last, given = None, False  # the row before this batch, and whether it was given out
    for batch in batches:
        cell, ids = (np.append(np.array([x], np.int64)[:last is not None], batch[c].to_numpy())
                     for c, x in zip(("cell", "set_id"), last or (0, 0)))
        if not len(cell):
            continue
        new = np.append(True, (cell[1:] != cell[:-1]) | (ids[1:] != ids[:-1]))
        cell, ids = cell[new], ids[new]
        same = cell[1:] == cell[:-1]
        keep = np.append(same, False) | np.insert(same, 0, False)
        keep[0] &= not given
        last, given = (cell[-1], ids[-1]), bool(keep[-1] or given and len(cell) == 1)
        yield pa.RecordBatch.from_arrays([pa.array(cell[keep]), pa.array(ids[keep])], names=["cell", "set_id"])


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of their sets' intersection and union."""
    pairs = cut_lineage(pairs)
    sets = sets.filter(may_be_in(pairs.select(F.explode(F.array("a", "b"))))("set_id"))
    left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("grams").alias("x")), "a")
    both = left.join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("y")), "b")
    same = F.size(F.array_intersect("x", "y")).cast("long")
    return both.select("a", "b", same.alias("same"), (F.size("x") + F.size("y") - same).alias("either"))


def sketches(grams: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bit or more for each n-gram of each set, and the number of 64-bit words of each sketch, a power of two.

    Each bit is the parity of the n-grams dealt to it. So two sketches differ in no more bits than their sets do in
    n-grams, also after one is folded to the length of the other.
    """
    widths = 1 << np.ceil(np.log2(np.clip(sizes / 64, 1, SKETCH))).astype(np.int64)
    first = np.cumsum(widths) - widths
    bits = np.zeros(int(widths.sum()), dtype=np.uint64)
    at, row = mix(grams ^ np.uint64(0x5BD1E995)), np.repeat(np.arange(len(sizes)), sizes)
    word = (at >> np.uint64(6)) & (widths[row] - 1).astype(np.uint64)
    np.bitwise_xor.at(bits, first[row] + word.astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return bits, widths


def possible_links(cell: np.ndarray, sizes: np.ndarray, bits: np.ndarray, widths: np.ndarray,
                   least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) that connect all sets of a cell whose sketches allow a link; rows are in the order of ``cell``."""
    begins = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    counts = np.diff(np.r_[begins, len(cell)])
    shortest, first = np.repeat(np.minimum.reduceat(widths, begins), counts), np.cumsum(widths) - widths
    left = np.repeat(begins + counts, counts) - np.arange(len(cell)) - 1  # rows of the cell that follow
    apart = float((1 - least) / (1 + least))
    found = []
    for width in np.unique(shortest).tolist():
        rows = np.flatnonzero(shortest == width)
        folded = np.zeros((len(rows), width), dtype=np.uint64)
        for part in range(0, int(widths[rows].max()), width):
            there = widths[rows] > part
            folded[there] ^= bits[first[rows[there], None] + part + np.arange(width)]
        label, size, todo, step = np.arange(len(rows)), sizes[rows], np.arange(len(rows)), 0
        while True:
            step += 1
            todo = todo[left[rows[todo]] >= step]
            if not len(todo):
                break
            a = todo[label[todo] != label[todo + step]]
            differ = np.bitwise_count(folded[a] ^ folded[a + step]).sum(axis=1)
            a = a[differ <= (size[a] + size[a + step]) * apart + 1e-6]
            if len(a):
                found.append((rows[a], rows[a + step]))
                low, high = np.minimum(label[a], label[a + step]), np.maximum(label[a], label[a + step])
                label[high] = low
                while (label[label] != label).any():
                    label = label[label]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _possible(members: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Pairs (a, b) that connect all sets which share a cell of (cell, set_id) and may be linked."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        sketch = rows["sketch"].combine_chunks()
        a, b = possible_links(rows["cell"].to_numpy(), rows["size"].to_numpy(), sketch.flatten().to_numpy().view(np.uint64),
                              sketch.value_lengths().to_numpy().astype(np.int64), least)
        ids = rows["set_id"].to_numpy()
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last cell, which may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
                cell = held["cell"].to_numpy()
                begin = int(np.searchsorted(cell, cell[-1]))
                if begin:
                    yield links(held.slice(0, begin))
                held = held.slice(begin)
        if held:
            yield links(held)

    return members.join(sets.select("set_id", F.size("grams").cast("long").alias("size"), "sketch"), "set_id") \
        .select("cell", "set_id", "size", "sketch").repartition("cell").sortWithinPartitions("cell") \
        .mapInArrow(compare, "a long, b long").distinct()


def _regions(shared: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """(set_id, region): sets that share a cell and may be linked, directly or over others, share a region.

    A cell of more than ``LEAF`` sets goes to one region as it is.
    """
    counts = shared.groupBy("cell").agg(F.count("*").alias("n"), F.min("set_id").alias("b"))
    small = shared.join(counts.filter(F.col("n") <= LEAF).select("cell"), "cell")
    large = shared.join(counts.filter(F.col("n") > LEAF), "cell").select(F.col("set_id").alias("a"), "b")
    return connected_components(_possible(small, sets, least).unionByName(large)) \
        .select(F.col("node").alias("set_id"), F.col("component").alias("region"))


def _split(regions: DataFrame, sets: DataFrame, least: Fraction) -> tuple[DataFrame, DataFrame]:
    """One step down: pairs (a, b) of each set with its region's pivot, and the cells that the others share.

    The centre of a region has the n-grams of more than half of its sets. A set is described by its difference
    from the centre, which keeps all symmetric differences as they are, and the set with the least difference is
    the pivot. Two other sets x and y within r of each other, with differences X and Y from the centre, have
    ``|X| + |Y| - 2 |X & Y| <= h``. So either they have an n-gram of X and Y in common, among the rarest few, or
    both lie so close to the centre that they meet there.
    """
    sizes = regions.groupBy("region").agg(F.count("*").alias("n_sets"))
    sets = sets.filter(may_be_in(regions.select("set_id"))("set_id"))
    held = cut_lineage(regions.join(sets, "set_id").join(sizes, "region"))
    counts = held.select("region", "n_sets", F.explode("grams").alias("gram")).groupBy("region", "n_sets", "gram") \
        .agg(F.count("*").alias("n"))
    counts = cut_lineage(counts)
    centre = counts.filter("2 * n > n_sets").groupBy("region").agg(F.collect_list("gram").alias("centre"))
    off = held.join(centre, "region", "left").withColumn("centre", F.coalesce("centre", F.array().cast("array<long>"))) \
        .select("region", "set_id", F.size("grams").alias("size"),
                F.array_union(F.array_except("grams", "centre"), F.array_except("centre", "grams")).alias("off"))
    off = cut_lineage(off.withColumn("n_off", F.size("off")))
    nearest = off.groupBy("region").agg(F.min(F.struct("n_off", "set_id")).alias("z"))
    rest = off.join(nearest, "region").filter("set_id <> z.set_id")
    second = rest.groupBy("region").agg(F.min("n_off").alias("second"))
    most = F.floor(F.col("size") * (1 + 1 / float(least)) * float((1 - least) / (1 + least)) + 1e-6)
    rest = rest.join(second, "region").withColumn("h", most)
    overlap = F.greatest(F.lit(1), F.ceil((F.col("n_off") + F.col("second") - F.col("h")) / 2))
    seen = F.least(F.col("n"), F.col("n_sets") - F.col("n"))  # sets whose difference has the n-gram, about
    ranked = rest.select("region", "set_id", (F.col("n_off") - overlap + 1).alias("take"), F.explode("off").alias("gram")) \
        .join(counts, ["region", "gram"]) \
        .withColumn("nth", F.row_number().over(Window.partitionBy("set_id").orderBy(seen, "gram"))) \
        .filter("nth <= take").select(F.xxhash64("region", "gram").alias("cell"), "set_id")
    central = rest.filter("n_off + second <= h").select(F.xxhash64("region").alias("cell"), "set_id")
    return rest.select(F.col("set_id").alias("a"), F.col("z.set_id").alias("b")), ranked.unionByName(central)


def links_within(grams: list[np.ndarray], least: Fraction) -> np.ndarray:
    """For each of a few sets, the first one that it is linked with, directly or over others."""
    values, at, seen = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    sizes = np.array([len(g) for g in grams], dtype=np.int64)
    row, shared = np.repeat(np.arange(len(grams)), sizes), seen > 1
    column = np.cumsum(shared) - 1
    used = shared[at]
    row, column = row[used], column[at[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    same = np.zeros((len(grams), len(grams)), dtype=np.float32)
    for first in range(0, int(shared.sum()), 4096):  # a bounded part of the n-grams at a time
        a, b = np.searchsorted(column, (first, first + 4096))
        part = np.zeros((len(grams), 4096), dtype=np.float32)
        part[row[a:b], column[a:b] - first] = 1
        same += part @ part.T
    # same / (a + b - same) >= p / q, in whole numbers
    linked = same.astype(np.int64) * (least.denominator + least.numerator) >= (sizes[:, None] + sizes) * least.numerator
    np.fill_diagonal(linked, True)
    label = np.arange(len(grams))
    while True:
        new = np.where(linked, label, len(grams)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def _leaves(regions: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Links (a, b) within regions of ``LEAF`` sets or fewer, each compared as a whole in one task."""

    def compare(region: pd.DataFrame) -> pd.DataFrame:
        first = links_within([np.asarray(g) for g in region["grams"]], least)
        ids = region["set_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[first]})[first != np.arange(len(ids))]

    sets = sets.filter(may_be_in(regions.select("set_id"))("set_id"))
    return regions.join(sets, "set_id").groupBy("region").applyInPandas(compare, "a long, b long")


def link_sets(members: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """(node, component) of all sets that are linked, from the cells' members (cell, set_id)."""
    near = F.col("same") * least.denominator >= F.col("either") * least.numerator
    # Most sets have one pivot in nearly all of their cells; that link comes first and settles most cells.
    pivots = members.groupBy("cell").agg(F.min("set_id").alias("pivot"))
    often = members.join(pivots, "cell").filter("set_id <> pivot").groupBy("set_id", "pivot").count()
    first = often.groupBy("set_id").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b"))
    couples = first.select(F.col("set_id").alias("cell"), F.explode(F.array("set_id", "b")).alias("set_id"))
    edges = cut_lineage(_distances(_possible(couples, sets, least), sets).filter(near).select("a", "b"))
    while True:
        linked = cut_lineage(connected_components(edges))
        named = members.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left") \
            .withColumn("component", F.coalesce("component", "set_id"))
        unsettled = named.groupBy("cell").agg(F.min("component").alias("c"), F.max("component").alias("d")).filter("c <> d")
        members = cut_lineage(members.join(unsettled.select("cell"), "cell"))
        if members.isEmpty():
            return linked
        regions = _regions(members, sets, least)
        sizes = regions.groupBy("region").agg(F.count("*").alias("n"))
        regions = cut_lineage(regions.join(sizes, "region"))
        edges = edges.unionByName(_leaves(regions.filter(F.col("n") <= LEAF).drop("n"), sets, least))
        large = regions.filter(F.col("n") > LEAF).drop("n")
        if large.isEmpty():
            return connected_components(edges)
        pairs, members = _split(large, sets, least)
        edges = cut_lineage(edges.unionByName(_distances(pairs, sets).filter(near).select("a", "b")))


def near_copy_groups(docs: DataFrame, words: int = 5, least: Fraction = Fraction(4, 5), key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``.

    Rows are linked when the Jaccard similarity of their word n-grams is ``least`` or more; component_id is the
    least id that can be reached by links. Words end at white space, A-Z count as a-z. Null, empty and blank
    texts have no n-grams and are linked with nothing. Rows without an id take part, but name no component
    unless no row of theirs has one. An empty table gives an empty table.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near-copies")
    docs = docs.select(F.col(key), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                grams, sizes = shingle_sets(batch["text"], words)
                yield pa.RecordBatch.from_arrays([batch[key], pa.array(sizes), pa.array(set_ids(grams, sizes))],
                                                 names=[key, "n_shingles", "set_id"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                grams, sizes = shingle_sets(batch["text"], words)
                names, counts = cells(grams, sizes, least)
                ids = set_ids(grams, sizes)
                once = np.isin(np.arange(len(ids)), np.unique(ids, return_index=True)[1])
                told = np.repeat(once, counts)
                yield pa.RecordBatch.from_arrays([pa.array(names[told]), pa.array(np.repeat(ids, counts)[told])],
                                                 names=["cell", "set_id"])

    kind = docs.schema[key].dataType.simpleString()
    docs.mapInArrow(sketch, f"`{key}` {kind}, n_shingles long, set_id long").write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    # Cells take more room than the texts have, so they are worked out again instead of being stored.
    members = cut_lineage(docs.select("text").mapInArrow(deal, "cell long, set_id long").repartition("cell")
                          .sortWithinPartitions("cell", "set_id").mapInArrow(shared_cells, "cell long, set_id long"))

    wanted = cut_lineage(members.select("set_id").distinct())
    may_be_wanted = filter_of(wanted)

    def texts_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                ids, at = np.unique(set_ids(*shingle_sets(batch["text"], words)), return_index=True)
                told = may_be_wanted(ids)
                ids, at = ids[told], at[told]
                yield pa.RecordBatch.from_arrays([pa.array(ids), batch["text"].take(pa.array(at))], names=["set_id", "text"])

    def members_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                grams, sizes = shingle_sets(batch["text"], words)
                bits, widths = sketches(grams, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch["set_id"], list_column(grams.view(np.int64), sizes), list_column(bits.view(np.int64), widths)],
                    names=["set_id", "grams", "sketch"])

    docs.select("text").mapInArrow(texts_once, "set_id long, text string") \
        .groupBy("set_id").agg(F.first("text").alias("text")).join(wanted, "set_id", "left_semi") \
        .mapInArrow(members_of, "set_id long, grams array<long>, sketch array<long>").write.parquet(f"{work}/sets")
    linked = link_sets(members, spark.read.parquet(f"{work}/sets"), least)
    named = rows.select(key, "n_shingles", "set_id").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    least_id = named.filter("n_shingles > 0").groupBy("component").agg(F.min(key).alias("component_id"))
    return named.join(least_id, "component", "left").select(
        key, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"))


def near_copies_report(docs: DataFrame) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_copy_groups(docs, words=3, least=Fraction(9, 10))
