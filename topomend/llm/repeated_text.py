"""Removes long passages that occur more than once in a collection, by suffix arrays of the places that can repeat.

A string of ``length`` bytes is repeated when it also starts anywhere else, in the same text or another one. All bytes
that such strings cover go. To find them:

1. The anchor of a string is the least hash of the shorter grams inside it. Equal strings have equal anchors, and strings
   that start next to each other mostly share one, so a text falls into short pieces, each with one anchor for all of its
   strings. Pieces are exchanged by anchor as digests. One whose anchor occurs nowhere else, nor twice in itself, has
   nothing repeated, and in equal pieces everything is.
2. Different pieces with one anchor may have some strings in common. Their bytes are fetched once for each kind, and
   those of an anchor meet in one task. There, breadth-first backward extension on the Burrows-Wheeler transform of
   the pieces derives the common prefixes of neighbouring suffixes by increasing value. It stops at ``length``: places
   without a value by then begin a repeated string.
3. Very common anchors have more kinds of pieces than one task should hold. These pieces are cut up again by longer
   grams, which tell more of them apart, at last by grams of the whole length, where pieces are equal or not.

Equal texts count as one that occurs several times. Texts that share nothing are read once, and never exchanged as a
whole more than once. Texts are told apart by SHA-256, pieces with one anchor by 64-bit digests. Null texts are empty;
rows are not told apart by id, so null and repeated ids do no harm. Empty tables give empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topomend.llm.batches import text_bytes, text_slices, word_hashes
from topomend.session import cut_lineage, new_work_dir

#: So many strings are looked at together, and a piece holds so many at the most.
SECTION, PIECE = 1 << 22, 1 << 10
#: An anchor with more kinds of pieces than this is cut up again.
KINDS = 2048
#: Pieces of about so many bytes share a suffix array.
ARRAY_BYTES = 1 << 20

#: Between pieces; this byte never occurs in UTF-8.
_END = 255
_AS_IS = np.arange(256, dtype=np.uint8)
_PIECES = "array<struct<start: long, strings: long, anchor: long, digest: long, again: boolean>>"


def gram_sizes(length: int) -> list[int]:
    """Bytes in the grams whose least hash is an anchor, at each cut."""
    return [length - slack for slack in (2 * length // 3, length // 8, length // 64, 0)]


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values, from running minima of blocks, forwards and backwards."""
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - size + 1], ahead[size - 1:len(values)])


def cut_pieces(raw: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, anchor and digest of all pieces of the texts ``raw[offsets[i]:offsets[i + 1]]``.

    The last item says whether a piece has its anchor more than once, as periodic text does, so that it can hold a string twice.
    """
    data, parts = raw.tobytes(), []
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for first in range(0, len(raw) - length + 1, SECTION):
        part = raw[first:first + SECTION + length - 1]
        at = np.arange(len(part) - gram + 1)
        grams, window = word_hashes(part, at, at + gram, _AS_IS), length - gram + 1
        anchor = least_in_windows(grams, window)
        # A gram is an anchor if it is the greatest of the anchors around it.
        around = ~least_in_windows(np.pad(~anchor, window - 1, constant_values=np.iinfo(anchor.dtype).max), window)
        anchors = first + np.flatnonzero(grams == around)
        twice = np.flatnonzero(grams[anchors[1:] - first] == grams[anchors[:-1] - first])
        at = first + np.arange(len(anchor))
        inside = at + length <= ends[at]
        at, anchor = at[inside], anchor[inside]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
        starts = np.flatnonzero(new)
        new |= (np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))) % PIECE == 0
        starts = np.flatnonzero(new)
        start, strings = at[starts], np.diff(np.append(starts, len(at)))
        # The first pair of equal neighbours that begins in the piece also has to end there.
        pair = np.append(anchors[twice + 1], np.iinfo(np.int64).max)[np.searchsorted(anchors[twice], start)]
        parts.append((start, strings, anchor[starts].view(np.int64), pair < start + strings + length - gram))
    if not parts:
        return (*(np.zeros(0, np.int64),) * 4, np.zeros(0, bool))
    start, strings, anchor, again = (np.concatenate(x) for x in zip(*parts))
    digests = b"".join(hashlib.blake2b(data[a:b], digest_size=8).digest()
                       for a, b in zip(start.tolist(), (start + strings + length - 1).tolist()))
    return start, strings, anchor, np.frombuffer(digests, dtype=np.int64), again


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` bytes or more, by doubling what is compared."""
    n, size = len(text), 8
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    key, todo = key[order], np.arange(n)
    rank = np.zeros(n + 1, dtype=np.int64)  # of each suffix: 1 + the first place of those equal so far; 0 past the end
    while True:
        new = np.ones(len(key), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(key)))
        rank[order[todo]] = 1 + np.repeat(todo[starts], sizes)
        todo = todo[np.repeat(sizes, sizes) > 1]
        if size >= depth or not len(todo):
            return order
        rows = order[todo]
        key = rank[rows] * (n + 1) + rank[np.minimum(rows + size, n)]
        by_key = np.argsort(key, kind="stable")
        order[todo], key = rows[by_key], key[by_key]
        size *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text``, whether the ``length`` bytes from it on also start elsewhere.

    ``text`` ends with the separator. Strings across a separator, and those near the end, mean nothing.
    """
    n, order = len(text), suffix_order(text, length)
    before = text[order - 1]  # the Burrows-Wheeler transform
    by_byte = np.argsort(before, kind="stable")
    back = np.empty(n, dtype=np.int64)  # the place of each suffix that is longer by the byte before
    back[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    last = np.full(n, -1)  # the place before with the same byte
    last[by_byte[1:][same]] = by_byte[:-1][same]
    known = np.zeros(n + 1, dtype=bool)  # whether a place's common prefix with the one before it has a value yet
    new = np.append(0, 1 + np.flatnonzero(~same))  # suffixes that begin with another byte than the one before
    known[new] = known[n] = True
    for _ in range(1, length):
        # In each stretch that begins with a new value, the first suffix after every byte parts from the one before.
        bounds = np.flatnonzero(known)
        sizes = bounds[np.searchsorted(bounds, new) + 1] - new
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(new - (ends - sizes), sizes)
        new = back[at[last[at] < np.repeat(new, sizes)]]
        new = np.unique(new[~known[new]])
        if not len(new):
            break
        known[new] = True
    out = np.zeros(n, dtype=bool)
    out[order] = ~known[:-1] | ~known[1:]
    return out


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true flags."""
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _common_strings(length: int):
    """Compares pieces that come sorted by anchor; gives stretches of repeated strings (text, start, strings)."""

    def solve(pieces: list[dict]) -> pa.RecordBatch:
        bodies = [np.frombuffer(p["body"], dtype=np.uint8) for p in pieces]
        found = repeated_starts(np.concatenate([x for body in bodies for x in (body, [_END])]).astype(np.uint8), length)
        rows, at = [], 0
        for piece, body in zip(pieces, bodies):
            for a, b in zip(*_runs(found[at:at + piece["strings"]])):
                rows.append((piece["text"], piece["start"] + int(a), int(b - a)))
            at += len(body) + 1
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                          names=["text", "start", "strings"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in batch.to_pylist():
                if size > ARRAY_BYTES and piece["anchor"] != held[-1]["anchor"]:
                    yield solve(held)
                    held, size = [], 0
                held.append(piece)
                size += len(piece["body"])
        if held:
            yield solve(held)

    return compare


def _cut_texts(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                raw, offsets = text_bytes(batch["text"])
                start, *rest = cut_pieces(raw, offsets, length, gram_sizes(length)[0])
                row = np.searchsorted(offsets, start, side="right") - 1
                pieces = pa.StructArray.from_arrays(list(map(pa.array, (start - offsets[row], *rest))),
                                                    names=["start", "strings", "anchor", "digest", "again"])
                firsts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(firsts), pieces)], names=["id", "pieces"])
    return cut


def _cut_again(length: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "body"):
                raw, offsets = text_bytes(batch["body"])
                start, *rest = cut_pieces(raw, offsets, length, gram)
                row = np.searchsorted(offsets, start, side="right") - 1
                first = batch["start"].to_numpy()[row] + start - offsets[row]
                yield pa.RecordBatch.from_arrays(
                    [batch["text"].take(pa.array(row)), batch["copies"].take(pa.array(row)), *map(pa.array, (first, *rest))],
                    names=["text", "copies", "start", "strings", "anchor", "digest", "again"])
    return cut


def _take_bodies(length: int):
    """The bytes of the pieces that each text is asked for."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "body"):
                for text, body, pieces in zip(*(batch[c] for c in ("text", "body", "pieces"))):
                    data = body.as_buffer()
                    rows = [{**p, "text": text.as_py(), "body": data[p["start"]:p["start"] + p["strings"] + length - 1].to_pybytes()}
                            for p in pieces.as_py()]
                    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                        {"text": pa.int64(), "start": pa.int64(), "strings": pa.int64(), "anchor": pa.int64(), "copies": pa.int64(),
                         "large": pa.bool_(), "body": pa.binary()}))
    return take


def _remove(length: int):
    """What is left of each text without its repeated strings."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "body"):
                out = []
                for key, body, found in zip(*(batch[c] for c in ("id", "body", "found"))):
                    raw = np.frombuffer(body.as_buffer(), dtype=np.uint8)
                    start, strings = (found.values.field(i).to_numpy() for i in (0, 1))
                    change = np.bincount(start, minlength=len(raw) + 1) - np.bincount(start + strings + length - 1, minlength=len(raw) + 1)
                    gone = np.cumsum(change)[:-1] > 0
                    out.append((key.as_py(), int(gone.sum()), len(_runs(gone)[0]), raw[~gone].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["id", "n_removed", "n_spans", "kept"])
    return remove


def _repeated_strings(texts: DataFrame, bodies: DataFrame, length: int) -> DataFrame:
    """(text, start, strings): stretches of starts of repeated strings, of ``texts`` (text, copies, pieces)."""
    pieces = texts.select("text", "copies", F.explode("pieces").alias("p")).select("text", "copies", "p.*")
    found = []
    for gram in [*gram_sizes(length)[1:], None]:
        anchors = pieces.groupBy("anchor").agg(F.sum("copies").alias("n"), F.max("again").alias("again"),
                                               (F.min("digest") < F.max("digest")).alias("differ"))
        anchors = anchors.filter("n > 1 OR again").select("anchor", F.expr("differ OR n = 1").alias("differ"))
        shared = cut_lineage(pieces.drop("again").join(anchors, "anchor"))
        if gram is None:  # all strings with one anchor are equal now
            found.append(shared.select("text", "start", "strings"))
            break
        kinds = shared.filter("differ").groupBy("anchor", "digest").agg(
            F.least(F.sum("copies"), F.lit(2)).alias("copies"), F.min(F.struct("text", "start", "strings")).alias("one"))
        kinds = cut_lineage(kinds)
        found.append(shared.filter("NOT differ").unionByName(
            shared.filter("differ").join(kinds.filter("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi"))
            .select("text", "start", "strings"))
        if kinds.isEmpty():
            break
        large = kinds.groupBy("anchor").agg((F.count("*") > KINDS).alias("large"))
        asked = kinds.join(large, "anchor").select(
            "one.text", F.struct("one.start", "one.strings", "anchor", "copies", "large").alias("p"))
        path = new_work_dir(texts.sparkSession, "pieces")
        bodies.select("text", "body").join(asked.groupBy("text").agg(F.collect_list("p").alias("pieces")), "text").mapInArrow(
            _take_bodies(length), "text long, start long, strings long, anchor long, copies long, large boolean, body binary") \
            .write.parquet(path)
        taken = texts.sparkSession.read.parquet(path)
        found.append(taken.filter("NOT large").select("anchor", "text", "start", "strings", "body").repartition("anchor")
                     .sortWithinPartitions("anchor").mapInArrow(_common_strings(length), "text long, start long, strings long"))
        pieces = taken.filter("large").select("text", "start", "copies", "body").mapInArrow(
            _cut_again(length, gram), "text long, copies long, start long, strings long, anchor long, digest long, again boolean")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_repeated_text(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """One row per distinct text that holds a repeated string of ``length`` bytes.

    Returns id (binary SHA-256 of the text), n_removed (bytes), n_spans (of removed bytes in a row) and kept (the bytes left,
    as binary: cuts may fall inside a character).
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated")
    rows = docs.select(F.unhex(F.sha2(F.col(text), 256)).alias("id"), F.col(text).alias("text")).filter(F.octet_length("text") >= length)
    rows.mapInArrow(_cut_texts(length), f"id binary, pieces {_PIECES}").groupBy("id") \
        .agg(F.least(F.count("*"), F.lit(2)).alias("copies"), F.first("pieces").alias("pieces")) \
        .withColumn("text", F.monotonically_increasing_id()).write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    # Grouping first leaves one row of each text for the join, however often it occurs.
    rows.groupBy("id").agg(F.first("text").alias("body")).join(texts.select("id", "text"), "id") \
        .select("id", "text", F.col("body").cast("binary").alias("body")).write.parquet(f"{work}/bodies")
    bodies = spark.read.parquet(f"{work}/bodies")
    found = _repeated_strings(texts, bodies, length).groupBy("text").agg(F.collect_list(F.struct("start", "strings")).alias("found"))
    return bodies.join(found, "text").select("id", "body", "found").mapInArrow(
        _remove(length), "id binary, n_removed long, n_spans long, kept binary")


def repeated_text_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: its bytes, how many of them are in repeated strings, in how many spans, and the digest of the others."""
    found = without_repeated_text(docs, length).withColumn("digest", F.sha2("kept", 256)).drop("kept")
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("text_sha256")) \
        .withColumn("id", F.unhex("text_sha256")).join(found, "id", "left").select(
            "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
            F.coalesce("digest", "text_sha256").alias("kept_sha256"))
