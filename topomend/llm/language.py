"""Language identification: multinomial logistic regression on TF-IDF weights of character n-grams.

Pairs and triples of lower-case characters are hashed into a fixed number of slots. Document frequencies
are counted over all labelled documents. The weights are learnt from a bounded sample of them by
follow-the-regularised-leader with elastic-net penalties, which leaves most weights at zero, and a
temperature fitted on a part of the sample that the weights haven't seen makes the scores honest. The
model is small, whatever the data's size; every text is then read whole and scored in one pass.

A null text, or one without any letter, gets the language ``und`` with score 0, and so does every text when
there is no labelled row. Rows with a null label aren't learnt from. An empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topomend.llm.batches import text_slices

UNKNOWN = "und"
SLOTS = 1 << 12
#: What a text counts at least when batches are cut, since its counts take a row of ``SLOTS`` numbers.
ROW_BYTES = SLOTS // 2
#: Labelled documents of each language that the weights are learnt from, about.
SAMPLE = 600
#: Languages that a model tells apart, at most; the most frequent labels count.
LANGUAGES = 256

_LETTER = re.compile(r"[^\W\d_]")


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Counts of hashed character pairs and triples, one row of ``SLOTS`` per text."""
    low = [(t or "").lower() for t in texts]
    size = np.array([len(t) for t in low], dtype=np.int64)
    codes = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    row = np.repeat(np.arange(len(low), dtype=np.int64), size)
    total = np.zeros(len(low) * SLOTS, dtype=np.float32)
    for n in (2, 3):
        m = len(codes) - n + 1
        if m <= 0:
            continue
        h = np.full(m, n, dtype=np.uint32)
        for i in range(n):
            h = (h ^ codes[i:i + m]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        slot = row[:m] * SLOTS + (h % np.uint32(SLOTS))
        total += np.bincount(slot[row[:m] == row[n - 1:]], minlength=len(total))
    return total.reshape(len(low), SLOTS)


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row per slot and one for the bias, a column per language
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf
        return x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        z = (self.features(counts) @ self.weights[:-1] + self.weights[-1]) / self.temperature
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def follow_the_leader(x: np.ndarray, y: np.ndarray, classes: int, alpha: float = 2.0, beta: float = 1.0,
                      l1: float = 0.05, l2: float = 0.02, epochs: int = 4) -> np.ndarray:
    """Weights by per-coordinate FTRL-proximal steps, one document at a time."""
    z = np.zeros((x.shape[1], classes))
    n = np.zeros_like(z)
    rng = np.random.default_rng(1)

    def weights(at):
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            at = np.flatnonzero(x[i])
            w, value = weights(at), x[i, at]
            p = value @ w
            p = np.exp(p - p.max())
            p /= p.sum()
            p[y[i]] -= 1
            g = np.outer(value, p)
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature of a fixed grid with the least log loss."""
    def loss(t: float) -> float:
        s = logits / t
        return float((np.logaddexp.reduce(s, axis=1) - s[np.arange(len(y)), y]).mean())

    return float(min(np.geomspace(0.02, 5, 60), key=loss)) if len(y) else 1.0


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model | None:
    """A model from the rows of ``labelled`` that have text and a label; None if there are none."""
    labelled = labelled.select(key, text, lang).filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[lang]: r["n"] for r in labelled.groupBy(lang).agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), lang).limit(LANGUAGES).collect()}
    if not sizes:
        return None

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS + 1, dtype=np.int64)
        for whole in batches:
            for batch in text_slices(whole, text, least=ROW_BYTES):
                seen[:-1] += (ngram_counts(batch[text].to_pylist()) > 0).sum(0)
                seen[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS + 1)), pa.array(seen)], names=["slot", "n"])

    seen = np.zeros(SLOTS + 1)
    for row in labelled.select(text).mapInArrow(frequencies, "slot long, n long") \
            .groupBy("slot").agg(F.sum("n").alias("n")).collect():
        seen[row["slot"]] = row["n"]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text, least=ROW_BYTES):
                x = np.minimum(ngram_counts(batch[text].to_pylist()), 65535).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([batch[lang], pa.array([r.tobytes() for r in x])], names=[lang, "x"])

    share = F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, SAMPLE / n))])
    chance = (F.xxhash64(F.lit("sample"), F.col(key), F.length(text)) % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    rows = labelled.filter(chance < share[F.col(lang)]).select(text, lang) \
        .mapInArrow(counted, T.StructType([T.StructField(lang, T.StringType()), T.StructField("x", T.BinaryType())])) \
        .collect()
    rows.sort(key=lambda r: (r["x"], r[lang]))
    languages = sorted(sizes)
    model = Model(languages, idf, np.zeros((SLOTS + 1, len(languages))))
    y = np.array([languages.index(r[lang]) for r in rows], dtype=np.int64)
    counts = np.array([np.frombuffer(r["x"], dtype=np.uint16) for r in rows], dtype=np.float32).reshape(-1, SLOTS)
    x = np.column_stack([model.features(counts), np.ones(len(y), dtype=np.float32)])
    held = np.random.default_rng(2).random(len(y)) < 0.2
    model.weights = follow_the_leader(x[~held], y[~held], len(languages))
    model.temperature = fit_temperature(x[held] @ model.weights, y[held])
    return model


def identify_language(docs: DataFrame, model: Model | None, text: str = "text", lang_pred: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """``docs`` with the most likely language of ``text`` and its probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name not in (lang_pred, score)]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, text, least=ROW_BYTES):
                texts = batch[text].to_pylist()
                known = np.array([shared.value is not None and t is not None and bool(_LETTER.search(t)) for t in texts])
                langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                if known.any():
                    p = shared.value.probabilities(ngram_counts([t for t, k in zip(texts, known) if k]))
                    langs[known] = np.array(shared.value.languages, dtype=object)[p.argmax(1)]
                    scores[known] = p.max(1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[f.name] for f in kept), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=[*(f.name for f in kept), lang_pred, score])

    return docs.mapInArrow(predict, T.StructType(
        [*kept, T.StructField(lang_pred, T.StringType()), T.StructField(score, T.DoubleType())]))


def id_remainder(key: str, divisor: int) -> Column:
    """A stable split of rows: the checksum of the id's text, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string")) % divisor


def language_report(docs: DataFrame) -> DataFrame:
    """The language of every document, by a model that has not seen a third of them.

    Returns doc_id, held_out (true for the unseen third), lang_pred and score.
    """
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    model = train(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
