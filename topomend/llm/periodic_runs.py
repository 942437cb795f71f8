"""Periodic runs: stretches of words that repeat with a fixed period, as templates, loops and stuck crawlers leave them.

A run of period p is a stretch in which every word equals the one p words later, as long as no neighbouring word
carries on. It counts when it holds four periods or more. Periods are handled by octave, 2**k up to 2**(k + 1):

1. A document is cut into overlapping tiles for every octave, each reaching 3 * 2**k words to both sides of its
   boundary. A run of four periods always contains a boundary in such a way that words around it agree with those a
   period later. Each tile is solved by itself: the Z-functions of its boundary, one forwards and one backwards, tell
   for every period of the octave how far words agree. Agreement is measured by fingerprints, so that long
   repetitive texts cost no more than logarithmic time for each boundary and period.
2. Tiles yield fragments of runs. These are exchanged by document and period and stitched where they touch.
3. A stretch that lies within one of a smaller period repeats that one, and doesn't count.

Only texts with a fragment are read a second time. Words are maximal runs of anything but white space, and are compared
by 64-bit hashes as they are written. Null and blank texts have no words and no runs. Rows are told apart by a number of
their own, so null and repeated ids do no harm. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topomend.llm.batches import text_bytes, text_slices, word_hashes, word_spans
from topomend.session import new_work_dir

#: A run holds at least so many periods, and at least so many words.
PERIODS, WORDS = 4, 6
#: Pairs of boundary and period that are looked at together.
PAIRS = 1 << 20

_AS_IS = np.arange(256, dtype=np.uint8)
_PRIME, _BASE = np.uint64((1 << 61) - 1), np.uint64(0x123456789ABCDEF)
_LOW31, _LOW30 = np.uint64((1 << 31) - 1), np.uint64((1 << 30) - 1)


def _reduce(x: np.ndarray) -> np.ndarray:
    x = (x >> np.uint64(61)) + (x & _PRIME)
    return np.minimum(x, x - _PRIME)  # wraps round where x is less


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product modulo 2**61 - 1, from halves that fit 64 bits."""
    high_a, low_a, high_b, low_b = a >> np.uint64(31), a & _LOW31, b >> np.uint64(31), b & _LOW31
    middle = low_a * high_b + high_a * low_b
    return _reduce(np.uint64(2) * high_a * high_b + (middle >> np.uint64(30)) + ((middle & _LOW30) << np.uint64(31)) + low_a * low_b)


class Fingerprints:
    """Compares stretches of a sequence of 64-bit values in constant time, by sums modulo a prime."""

    def __init__(self, values: np.ndarray):
        powers = np.ones(len(values) + 1, dtype=np.uint64)
        done, step = 1, np.array([_BASE])
        while done < len(powers):
            more = min(done, len(powers) - done)
            powers[done:done + more] = _times(powers[:more], step)
            done, step = done + more, _times(step, step)
        terms = _times(_reduce(values), powers[:-1])
        high, low = np.cumsum(terms >> np.uint64(31), dtype=np.uint64), np.cumsum(terms & _LOW31, dtype=np.uint64)
        self.powers = powers
        self.sums = np.concatenate([[np.uint64(0)], _reduce(_times(_reduce(high), np.uint64(1 << 31)) + _reduce(low))])

    def agree(self, at: np.ndarray, size: int, later: np.ndarray) -> np.ndarray:
        """Whether each stretch of ``size`` values from ``at`` equals the one ``later`` values on."""
        here = _reduce(self.sums[at + size] + _PRIME - self.sums[at])
        there = _reduce(self.sums[at + later + size] + _PRIME - self.sums[at + later])
        return _times(here, self.powers[later]) == there


def z_values(prints: Fingerprints, at: np.ndarray, period: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many values from ``at`` on, or before it, equal those a period later; ``most`` at the most."""
    found = np.zeros(len(at), dtype=np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        rows = np.flatnonzero(found + step <= most)
        start = at[rows] - found[rows] - step if back else at[rows] + found[rows]
        found[rows[prints.agree(start, step, period[rows])]] += step
        step >>= 1
    return found


def run_fragments(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, period, start and end of stretches whose words equal those a period later, clipped to their tiles.

    ``words`` holds those of all texts, text i from ``offsets[i]`` on. Starts and ends count from the text's first word.
    """
    prints, sizes, out = Fingerprints(words), np.diff(offsets), []
    octave = 1
    while PERIODS * octave <= sizes.max(initial=0):
        reach = 3 * octave
        texts = np.flatnonzero(sizes >= PERIODS * octave)
        tiles = -(-sizes[texts] // reach)
        text = np.repeat(texts, tiles)
        boundary = offsets[text] + reach * (np.arange(len(text)) - np.repeat(np.cumsum(tiles) - tiles, tiles))
        for first in range(0, len(text), max(1, PAIRS // octave)):
            part = slice(first, first + max(1, PAIRS // octave))
            out.append(_solve_tiles(words, prints, text[part], boundary[part], octave, offsets))
        octave *= 2
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4


def _solve_tiles(words: np.ndarray, prints: Fingerprints, text: np.ndarray, boundary: np.ndarray, octave: int,
                 offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fragments of runs around each boundary, for all periods of an octave."""
    periods, last = np.arange(octave, 2 * octave), len(words) - 1

    def same(shift: int) -> np.ndarray:
        at = np.clip(boundary + shift, 0, last)[:, None]
        return words[at] == words[np.minimum(at + periods, last)]

    # Four periods of agreement and more reach three words to one side at least. This spares nearly all pairs the search.
    near = same(0)
    near &= same(1) & same(2) | same(-1) & same(-2) & same(-3)
    tile, column = np.nonzero(near)
    period, at, row = periods[column], boundary[tile], text[tile]
    begin, end, reach = offsets[row], offsets[row + 1], 3 * octave
    ahead = z_values(prints, at, period, np.clip(end - period - at, 0, reach), back=False)
    behind = z_values(prints, at, period, np.where(ahead > 0, np.minimum(at - begin, reach), 0), back=True)
    whole = (ahead < reach) & (behind < reach)  # not clipped: the run ends inside the tile
    long = ahead + behind + period >= np.maximum(PERIODS * period, WORDS)
    good = np.flatnonzero((ahead > 0) & (long | ~whole))
    tile, period, row, start, end = tile[good], period[good], row[good], (at - behind)[good], (at + ahead)[good]
    # Where two periods of a tile hold on a stretch as long as both together, so does a smaller one of another octave.
    shared = np.minimum(end[:-1] + period[:-1], end[1:] + period[1:]) - np.maximum(start[:-1], start[1:])
    both = (tile[:-1] == tile[1:]) & (shared >= period[:-1] + period[1:])
    own = ~(np.append(both, False) | np.insert(both, 0, False)) if len(tile) else np.zeros(0, bool)
    return row[own], period[own], (start - offsets[row])[own], (end - offsets[row])[own]


def _first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of every text; the text itself if it has any, else the digest of its words."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            raw, offsets = text_bytes(batch["text"])
            starts, ends, doc = word_spans(raw, offsets)
            firsts = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            found = run_fragments(word_hashes(raw, starts, ends, _AS_IS), firsts)
            order = np.argsort(found[0], kind="stable")
            row, *columns = (x[order] for x in found)
            sizes = np.bincount(row, minlength=batch.num_rows)
            fragments = pa.StructArray.from_arrays(list(map(pa.array, columns)), names=["period", "first", "last"])
            texts = [text or "" for text in batch["text"].to_pylist()]
            digests = [None if n else _digest(text.encode().split()) for n, text in zip(sizes, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["number"], batch["id"], pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), fragments),
                 pa.array([text if n else None for n, text in zip(sizes, texts)], pa.string())],
                names=["number", "id", "collapsed_sha256", "fragments", "text"])


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def smallest_periods(stretches: list[dict]) -> list[tuple[int, int, int]]:
    """(start, period, length) of stretches that don't lie within one of a smaller period, by start, then period."""
    runs, starts, ends = [], [], []  # starts and ends: the stretches so far that no other one contains
    for s in sorted(stretches, key=lambda s: s["period"]):
        start, end = s["start"], s["start"] + s["length"]
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        runs.append((start, s["period"], s["length"]))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:max(first, last)], ends[first:max(first, last)] = [start], [end]
    return sorted(runs)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each text, and digests of them and of the words that stay when every run keeps one period only."""
    for batch in batches:
        out = []
        for number, text, stretches in zip(*(batch[c].to_pylist() for c in ("number", "text", "stretches"))):
            words, runs = text.encode().split(), smallest_periods(stretches or [])
            dropped = np.zeros(len(words) + 1, dtype=np.int64)
            for start, period, length in runs:
                dropped[start + period] += 1
                dropped[start + length] -= 1
            kept = np.flatnonzero(np.cumsum(dropped)[:-1] == 0)
            lines = "".join(f"{start},{length},{period}\n" for start, period, length in runs)
            out.append({"number": number, "runs": [{"start": s, "length": n, "period": p} for s, p, n in runs],
                        "runs_sha256": hashlib.sha256(lines.encode()).hexdigest(), "collapsed": _digest([words[i] for i in kept])})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema({
            "number": pa.int64(), "runs": pa.list_(pa.struct({x: pa.int64() for x in ("start", "length", "period")})),
            "runs_sha256": pa.string(), "collapsed": pa.string()}))


def stitch(fragments: DataFrame) -> DataFrame:
    """(number, period, start, length) of whole stretches, from fragments (number, period, first, last) that may touch."""
    along = Window.partitionBy("number", "period").orderBy("first", "last")
    before = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return fragments.withColumn("apart", F.coalesce((F.col("first") > before).cast("int"), F.lit(0))) \
        .withColumn("stretch", F.sum("apart").over(along)).groupBy("number", "period", "stretch") \
        .agg(F.min("first").alias("start"), (F.max("last") - F.min("first") + F.col("period")).alias("length")) \
        .filter(F.col("length") >= F.greatest(F.lit(WORDS), PERIODS * F.col("period"))).drop("stretch")


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every row's text: the key, runs (start, length, period in words), runs_sha256 and collapsed_sha256.

    Runs go by start, then period. The digests are those of the runs as lines of numbers, and of the words that are left,
    joined by spaces, when each run keeps its first period only.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "runs")
    kind = docs.schema[key].dataType.simpleString()
    docs.select(F.monotonically_increasing_id().alias("number"), F.col(key).alias("id"), F.col(text).alias("text")) \
        .mapInArrow(_first_look, f"number long, id {kind}, collapsed_sha256 string, "
                                 "fragments array<struct<period: long, first: long, last: long>>, text string") \
        .write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    stretches = stitch(rows.select("number", F.explode("fragments").alias("f")).select("number", "f.*")) \
        .groupBy("number").agg(F.collect_list(F.struct("start", "period", "length")).alias("stretches"))
    runs = "array<struct<start: long, length: long, period: long>>"
    found = rows.filter("text IS NOT NULL").select("number", "text").join(stretches, "number", "left") \
        .mapInArrow(_collapse, f"number long, runs {runs}, runs_sha256 string, collapsed string")
    return rows.select("number", "id", "collapsed_sha256").join(found, "number", "left").select(
        F.col("id").alias(key), F.coalesce("runs", F.array().cast(runs)).alias("runs"),
        F.coalesce("runs_sha256", F.sha2(F.lit(""), 256)).alias("runs_sha256"),
        F.coalesce("collapsed_sha256", "collapsed").alias("collapsed_sha256"))


def runs_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one with the most periods (ties: the first, then the shortest period), digests."""
    most = F.sort_array(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    best = F.get(most, F.lit(0))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
