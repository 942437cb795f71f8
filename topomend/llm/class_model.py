"""Scoring texts with a class-based bigram model.

Every word belongs to a class. The probability of a word is that of its class after the class before it, times
that of the word within its class: ``P(w | v) = P(c(w) | c(v)) * (n(w) + 1) / (N(c) + V(c) + 1)``. Words are runs
without white space, A-Z read as a-z, and every text is closed by an end mark that counts as a word.

Classes are found by exchange: units are moved, one after another, to the class that raises the likelihood of the
training texts most. The most frequent words are a unit each, all others are first grouped by their last letters. How often each
unit has each class beside it is counted over all training texts in every round; only these counts, of a fixed size,
come to the driver. Then every other word of the training texts moves to the class that suits its own neighbours best.
Only words that they don't have keep the class of their ending.

Counts of all words stay distributed. Words that make up ``FREQUENT`` or more of the text, at most ``1 / FREQUENT``
of them, are broadcast; the rest are joined.

Null and empty texts are one end mark. Without training texts every word is new and there is one class. An empty
table gives an empty table; rows with equal or null ids are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topomend.llm.batches import LOWER, list_column, mix, text_bytes, text_slices, word_hashes, word_spans
from topomend.session import new_work_dir

FREQUENT = 5e-7
WORD_UNITS = 2048
ENDING_UNITS = 1024
UNITS = WORD_UNITS + ENDING_UNITS
CLASSES = 32
ROUNDS = 5
#: The word that stands for the end of a text.
END = np.int64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word of all texts in a row, each text closed by ``END``, and each text's number."""
    raw, offsets = text_bytes(texts)
    starts, ends, doc = word_spans(raw, offsets)
    h = word_hashes(raw, starts, ends).view(np.int64)
    ending = np.zeros(len(starts), dtype=np.uint64)
    for back in (1, 2, 3):
        there = ends - back >= starts
        ending[there] = ending[there] * np.uint64(257) + LOWER[raw[ends[there] - back]].astype(np.uint64) + np.uint64(1)
    ending = (mix(ending) % np.uint64(ENDING_UNITS)).astype(np.int64)
    n = np.bincount(doc, minlength=len(texts))
    at = np.cumsum(n)
    return np.insert(h, at, END), np.insert(ending, at, 0), n + 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merged(parts):
        words, endings, n = map(np.concatenate, zip(*parts))
        words, at, back = np.unique(words, return_index=True, return_inverse=True)
        return words, endings[at], np.bincount(back, weights=n, minlength=len(words)).astype(np.int64)

    parts, rows = [], 0
    for whole in batches:
        for batch in text_slices(whole, "text"):
            words, endings, _ = tokens(batch["text"])
            parts.append(merged([(words, endings, np.ones(len(words)))]))
            rows += len(parts[-1][0])
            if rows > 2_000_000:  # pass on what has gathered, so that memory stays bounded
                yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(parts))), names=["word", "ending", "n"])
                parts, rows = [], 0
    if parts:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(parts))), names=["word", "ending", "n"])


@dataclass
class Vocabulary:
    """Frequent words, ascending, with their counts, and the unit of every code.

    A token's code is the place of its word here, or -1 less the ending for all other words. ``units`` has the units of
    frequent words first and those of endings last, backward, so that any code is an index into it.
    """

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray

    def codes(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return -1 - endings
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1 - endings)


def exchange(classes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One round of moves. ``left[u, g]``: how often unit u follows class g; ``right``: how often it precedes g."""
    f = lambda x: x * np.log(np.maximum(x, 1e-9))
    classes = classes.copy()
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, left)
    total = left.sum(1)
    size = np.bincount(classes, weights=total, minlength=CLASSES)
    for u in np.argsort(-total, kind="stable"):
        if not total[u]:
            break
        old = classes[u]
        pairs[:, old] -= left[u]
        pairs[old] -= right[u]
        np.maximum(pairs, 0, out=pairs)
        size[old] -= total[u]
        gain = (f(pairs + left[u][:, None]) - f(pairs)).sum(0) + (f(pairs + right[u]) - f(pairs)).sum(1) \
            - 2 * (f(size + total[u]) - f(size))
        new = classes[u] = int(np.argmax(gain + 1e-9 * (np.arange(CLASSES) == old)))
        pairs[:, new] += left[u]
        pairs[new] += right[u]
        size[new] += total[u]
    return classes


def _pairs(coded: DataFrame, units: Broadcast, classes: np.ndarray) -> np.ndarray:
    """Counts (side, unit, class) of each unit after and before each class, over all texts."""
    shared = coded.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * UNITS * CLASSES, dtype=np.int64)
        for batch in batches:
            own = units.value[batch["codes"].flatten().to_numpy()].astype(np.int64)
            before = np.roll(own, 1)  # every text ends with the end mark, so the next one begins after it
            total += np.bincount(np.concatenate([own * CLASSES + shared.value[before],
                                                 (UNITS + before) * CLASSES + shared.value[own]]), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    out = np.zeros(2 * UNITS * CLASSES)
    counted = coded.select("codes").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out[counted["at"].to_numpy(np.int64)] = counted["n"]
    return out.reshape(2, UNITS, CLASSES)


def best_classes(beside: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class that suits each word best, from how often it follows (first half) and precedes each class.

    ``pairs[g, c]`` is how often class c follows class g. What a word adds to the likelihood is linear in its own counts,
    since one word changes those of a class very little.
    """
    size = pairs.sum(0) + CLASSES / 2
    return (beside @ (np.log(np.concatenate([pairs, pairs.T]) + 0.5) - np.log(size))).argmax(1)


def _classes_of_words(coded: DataFrame, vocabulary: Broadcast, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(word, class) of every word of the texts that isn't a unit of its own, by the classes beside it."""
    by_code = coded.sparkSession.sparkContext.broadcast(classes[vocabulary.value.units])

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["codes"].flatten().to_numpy()
            own = by_code.value[codes]
            words = np.empty(len(codes), dtype=np.int64)
            words[codes < 0] = batch["rare"].flatten().to_numpy()
            words[codes >= 0] = vocabulary.value.words[codes[codes >= 0]]
            grouped = vocabulary.value.units[codes] >= WORD_UNITS
            kinds, which = np.unique(words[grouped], return_inverse=True)
            around = np.roll(own, 1)[grouped].astype(np.int64) * CLASSES + np.roll(own, -1)[grouped]
            at, n = np.unique(which * CLASSES ** 2 + around, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds[at // CLASSES ** 2]), pa.array((at % CLASSES ** 2).astype(np.int16)), pa.array(n)],
                                             names=["word", "at", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, at = np.zeros((batch.num_rows, 2 * CLASSES)), batch["beside"].flatten()
            row = np.repeat(np.arange(batch.num_rows), pa.compute.list_value_length(batch["beside"]).to_numpy())
            around, n = at.field("at").to_numpy(), at.field("n").to_numpy()
            np.add.at(counts, (row, around // CLASSES), n)
            np.add.at(counts, (row, CLASSES + around % CLASSES), n)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(best_classes(counts, pairs).astype(np.int8))], names=["word", "class"])

    # No word of these is frequent, so all of one may meet in a task. Both groupings share this exchange.
    return coded.select("codes", "rare").mapInArrow(beside, "word long, at short, n long").repartition("word").groupBy("word", "at").agg(F.sum("n").alias("n")) \
        .groupBy("word").agg(F.collect_list(F.struct("at", "n")).alias("beside")).mapInArrow(choose, "word long, class byte")


def score_texts(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of every row's text, by a model of the rows where ``learn_from`` is true.

    Returns the key, learnt, n_tokens, n_known (words that the training texts have), train_tokens, base_score (log10
    probability by single words), score (by the class model) and perplexity.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "class-model")
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    docs.filter("learnt").select("text").mapInArrow(_count_words, "word long, ending long, n long") \
        .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    n_all, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.filter((F.col("n") >= FREQUENT * n_all) | (F.col("word") == int(END))).toPandas()
    top = top.assign(last=top["word"] != END).sort_values(["last", "n", "word"], ascending=[True, False, True])
    own = np.arange(len(top)) < WORD_UNITS
    top["unit"] = np.where(own, np.arange(len(top)), WORD_UNITS + top["ending"])
    top = top.sort_values("word")
    endings = np.arange(WORD_UNITS, UNITS)[::-1]
    vocabulary = spark.sparkContext.broadcast(Vocabulary(top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64),
                                                         np.concatenate([top["unit"].to_numpy(np.int64), endings])))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text"):
                w, ending, n = tokens(batch["text"])
                codes = vocabulary.value.codes(w, ending)
                rare, doc = codes < 0, np.repeat(np.arange(len(n)), n)
                known = np.bincount(doc[~rare], minlength=len(n))
                logs = np.bincount(doc[~rare], weights=np.log10(vocabulary.value.counts[codes[~rare]] + 1.0), minlength=len(n))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["learnt"], pa.array(n), pa.array(known), pa.array(logs.astype(float)),
                     list_column(codes.astype(np.int32), n), list_column(w[rare], n - known)],
                    names=["id", "learnt", "n_tokens", "known", "logs", "codes", "rare"])

    docs.mapInArrow(encode, T.StructType([docs.schema["id"]] + T._parse_datatype_string(
        "learnt boolean, n_tokens long, known long, logs double, codes array<int>, rare array<long>").fields)) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{work}/coded")
    coded = spark.read.parquet(f"{work}/coded")
    learnt, units = coded.filter("learnt"), spark.sparkContext.broadcast(vocabulary.value.units)

    classes = np.arange(UNITS) % CLASSES
    for _ in range(ROUNDS):
        classes = exchange(classes, *_pairs(learnt, units, classes))
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, _pairs(learnt, units, classes)[0])

    # All other words of the training texts get a class by their own neighbours; endings are left for new words.
    words.join(_classes_of_words(learnt, vocabulary, classes, pairs), "word").select("word", "n", "class").write.parquet(f"{work}/classes")
    others = spark.read.parquet(f"{work}/classes")
    by_code = classes[vocabulary.value.units].astype(np.int8)
    frequent = others.filter(F.col("n") >= FREQUENT * n_all).toPandas()
    by_code[np.searchsorted(vocabulary.value.words, frequent["word"].to_numpy(np.int64))] = frequent["class"]
    kinds = np.bincount(classes[:min(len(top), WORD_UNITS)], minlength=CLASSES).astype(float)
    for row in others.groupBy("class").count().collect():
        kinds[row["class"]] += row["count"]
    table = spark.sparkContext.broadcast(by_code)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One byte for each token instead of its code: the class, or -1 less the ending's class for rare words."""
        for batch in batches:
            codes = batch["codes"].flatten().to_numpy()
            own = table.value[codes]
            yield batch.drop_columns(["codes"]).append_column(
                "codes", list_column(np.where(codes < 0, -1 - own, own).astype(np.int8), batch["n_tokens"].to_numpy()))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, n = batch["codes"].flatten().to_numpy(), batch["n_tokens"].to_numpy()
            own = np.where(codes < 0, -1 - codes, codes).astype(np.int8)
            # Where the rare words of each row begin among those of all rows; new words keep the class of their ending.
            rare, n_rare = np.flatnonzero(codes < 0), n - batch["known"].to_numpy()
            seen = batch["seen"].flatten()
            first = np.repeat(np.cumsum(n_rare) - n_rare, pa.compute.fill_null(pa.compute.list_value_length(batch["seen"]), 0).to_numpy())
            own[rare[first + seen.field("nth").to_numpy()]] = seen.field("class").to_numpy()
            yield batch.drop_columns(["codes", "seen"]).append_column("classes", list_column(own, n))

    rare = coded.select("row", F.posexplode("rare").alias("nth", "word")).join(others, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1.0)).alias("more"), F.count("*").alias("more_known"), F.collect_list(F.struct("nth", "class")).alias("seen"))
    kept = [f for f in coded.schema if f.name not in ("codes", "rare")]
    short = coded.drop("rare").mapInArrow(shorten, T.StructType([*kept, T.StructField("codes", T.ArrayType(T.ByteType()))]))
    joined = short.join(rare, "row", "left").drop("row")
    plain = [f for f in joined.schema if f.name not in ("codes", "seen")]
    joined.mapInArrow(classify, T.StructType([*plain, T.StructField("classes", T.ArrayType(T.ByteType()))])).write.parquet(f"{work}/classed")
    classed = spark.read.parquet(f"{work}/classed")

    end = int(by_code[np.searchsorted(vocabulary.value.words, END)]) if len(top) else int(by_code[-1])

    def transitions(lists: pa.ListArray) -> np.ndarray:
        own = lists.flatten().to_numpy().astype(np.int64)
        return np.concatenate([[end], own[:-1]])[:len(own)] * CLASSES + own

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.bincount(transitions(b["classes"]), minlength=CLASSES ** 2) for b in batches), np.zeros(CLASSES ** 2, dtype=np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES ** 2)), pa.array(total)], names=["at", "n"])

    pairs = np.zeros(CLASSES ** 2)
    for row in classed.filter("learnt").select("classes").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        pairs[row["at"]] = row["n"]
    pairs = pairs.reshape(CLASSES, CLASSES)
    size = pairs.sum(0)
    usual = (size + 1) / (size + 1).sum()
    step = (np.log10((pairs + 10 * usual) / (pairs.sum(1, keepdims=True) + 10)) - np.log10(size + kinds + 1)).ravel()

    def by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.concatenate([[0.0], np.cumsum(step[transitions(batch["classes"])])])[
                np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())])]
            yield batch.drop_columns(["classes"]).append_column("steps", pa.array(np.diff(ends)))

    scored = classed.mapInArrow(by_class, T.StructType([*plain, T.StructField("steps", T.DoubleType())]))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0))
    score = logs + F.col("steps")
    return scored.select(
        F.col("id").alias(key), "learnt", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n_all + n_words + 1))).alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))
