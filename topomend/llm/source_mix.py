"""Mixing sources to target weights, with fair schedules.

Each source's documents, in a random but repeatable order, are cut into blocks of equal length. A source
with a share ``w`` of the slots has its block ``i`` released at slot ``i / w`` and due by ``(i + 1) / w``.
Serving the released block that is due first keeps every source within less than one block of its target at
all times, so any stretch of the mixed order has the target mixture.

Every source has its own share, and shares are whole numbers of any size, so that no rounding adds up over a
long table. The schedule is made on the driver from the sources' sizes alone, with one row for each block, and
every document finds its slot by a join with it. No task sees a whole source: running totals are taken within
small buckets and then over the buckets.

All documents stay. Once a source is used up its slots are free, and the others keep their proportions.
Null sources count as a source without a name, null texts as empty. An empty table gives an empty table.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
#: Weights are kept to this fraction of the weight of a source with one character.
FINEST = 1 << 32
#: Sources without a share of their own are mixed as one, under this name.
OTHERS = "(others)"
BUCKETS = 1024


def fair_schedule(shares: dict[str, int], blocks: dict[str, int] | None = None) -> list[tuple[str, int, int, int, int]]:
    """(source, block, release, deadline, slot) of the first ``blocks`` of each source.

    Without ``blocks``, for one period of ``sum(shares.values())`` slots, after which the schedule repeats.
    """
    period, blocks = sum(shares.values()), shares if blocks is None else blocks
    window = lambda source, i: (i * period // shares[source], -(-(i + 1) * period // shares[source]))
    coming = [(0, window(s, 0)[1], s, 0) for s in sorted(shares) if shares[s] > 0 and blocks.get(s, 0) > 0]
    heapq.heapify(coming)
    ready: list[tuple[int, str, int, int]] = []
    out, slot = [], 0
    while coming or ready:
        if not ready:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            release, deadline, source, i = heapq.heappop(coming)
            heapq.heappush(ready, (deadline, source, i, release))
        deadline, source, i, release = heapq.heappop(ready)
        out.append((source, i, release, deadline, slot))
        if i + 1 < blocks[source]:
            after = window(source, i + 1)
            heapq.heappush(coming, (after[0], after[1], source, i + 1))
        slot += 1
    return out


def tempered_shares(docs: DataFrame, exponent: float = 0.5, source: str = "source", text: str = "text") -> dict[str, int]:
    """The share of every source: its characters to the power ``exponent``; 1 keeps natural proportions."""
    name = F.coalesce(F.col(source), F.lit(""))
    sizes = docs.groupBy(name.alias("name")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("n"))
    return {r["name"]: max(1, round(max(r["n"], 1) ** exponent * FINEST)) for r in sizes.collect()}


def mix_sources(docs: DataFrame, shares: dict[str, int], block_chars: int = BLOCK_CHARS, key: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with the columns block, release, deadline, slot and place.

    ``shares`` says how the slots are divided. Sources without a share are mixed as one, under ``OTHERS`` if
    that has a share, else with a share of 1. Order by ``slot, place`` to read the mixture.
    """
    spark, added = docs.sparkSession, ("block", "release", "deadline", "slot", "place")
    shares = {s: w for s, w in shares.items() if w > 0}
    named = F.broadcast(spark.createDataFrame([(s,) for s in shares], "_named string"))
    draw = F.xxhash64(F.lit("mix"), F.col(key), F.length(text))
    rows = docs.drop(*added).join(named, F.coalesce(F.col(source), F.lit("")) == F.col("_named"), "left").withColumns({
        "_mix": F.coalesce("_named", F.lit(OTHERS)), "_draw": draw,
        "_bucket": F.pmod(draw, F.lit(BUCKETS)), "_size": F.coalesce(F.length(text), F.lit(0)).cast("long")})
    # Empty texts at the end of a source may stand just behind its last character.
    blocks = {r["_mix"]: r["n"] // block_chars + 1 for r in rows.groupBy("_mix").agg(F.sum("_size").alias("n")).collect()}
    if OTHERS in blocks:
        shares.setdefault(OTHERS, 1)
    columns = list(zip(*fair_schedule(shares, blocks))) or [()] * 5
    kinds = [pa.string(), *[pa.int64()] * 4]
    plan = F.broadcast(spark.createDataFrame(pa.table(
        [pa.array(c, k) for c, k in zip(columns, kinds)], names=["_source", "_nth", "release", "deadline", "slot"])))
    totals = rows.groupBy("_mix", "_bucket").agg(F.sum("_size").alias("_total"))
    before = F.coalesce(F.sum("_total").over(
        Window.partitionBy("_mix").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = totals.select("_mix", "_bucket", before.alias("_before"))
    within = Window.partitionBy("_mix", "_bucket").orderBy("_draw", key).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0))) \
        .join(totals, ["_mix", "_bucket"]) \
        .withColumn("place", F.col("_before") + F.col("_within")) \
        .withColumn("block", F.floor(F.col("place") / block_chars)) \
        .join(plan, (F.col("_mix") == F.col("_source")) & (F.col("block") == F.col("_nth"))) \
        .select(*[c for c in docs.columns if c not in added], *added)


def mixing_plan(docs: DataFrame) -> DataFrame:
    """Where each document goes in a mixture that evens out large and small sources.

    Returns doc_id, source, its block within the source, the block's release, deadline and slot, and place,
    the characters of the source before the document.
    """
    docs = docs.select("doc_id", "source", "text")
    return mix_sources(docs, tempered_shares(docs)).drop("text")
