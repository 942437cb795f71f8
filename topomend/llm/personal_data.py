"""Finding personal data: patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment card and phone numbers. A conditional random field
then labels every word that holds a digit or an ``@``. Its graph has a node for each such word, an edge
between neighbours in a phrase, and skip edges among words that repeat each other, wherever in the document
they are: words with the same letters and digits, and numbers with the same last digits. Skip edges start at
a word that a pattern has found, if there is one, so that its label reaches every repeat in one step. Words
inside a pattern's match are observed; loopy belief propagation carries their labels along the edges, so that
a number once written as ``+1 (555) 555-0100`` is still found where it is repeated as ``555-0100``. All other
words can only have the label "other" and need no node.

The field is trained piece by piece, from counts over all documents: how often a word's shape has each
label, and which labels the two ends of each kind of edge have together. A repeat of a word that a pattern has
found counts as found, else the field would learn to miss what the patterns miss.

Null and empty texts hold nothing; an empty table gives an empty table and an untrained field, which adds
nothing. Spans count code points; the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topomend.llm.batches import text_bytes, text_slices
from topomend.llm.secrets import joined, map_spans

KINDS = ["email", "ip", "card", "phone"]
OTHER = len(KINDS)
LABELS = OTHER + 1
#: Word shapes are counted in this many slots.
SHAPES = 1 << 12
NEIGHBOUR, SKIP = SHAPES, SHAPES + LABELS
#: A word is added when its label is this sure.
SURE = 0.9
#: Numbers that agree in so many last digits repeat each other.
LAST_DIGITS = 7

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Begins at the first character of a word only, and never goes back, so that long words without a digit are read once.
_WORD = re.compile(r"(?<![^\s,;:!?\"'<>])[^\s,;:!?\"'<>0-9@]*+[0-9@][^\s,;:!?\"'<>]*+")
_HOLDS = np.zeros(256, dtype=bool)
_HOLDS[[*range(ord("0"), ord("9") + 1), ord("@")]] = True


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the four patterns, leftmost first and not overlapping within a kind."""
    out, last = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            out.append(("email", start, m.end()))
            last = m.end()
    out += [("ip", *m.span()) for m in _IP.finditer(text)
            if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    out += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def _shape(word: str) -> int:
    """The slot of a word's shape: runs of digits with their length, runs of letters without."""
    said = re.sub(r"[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", re.sub(r"[^\W\d_]+", "a", word))
    h = 0
    for c in said:
        h = (h * 1000003 ^ ord(c)) & 0xFFFFFFFF
    return (h ^ h >> 15) % SHAPES


def graph(text: str, spans: list[tuple[str, int, int]]):
    """Words with a digit or ``@``: (start, end, shape), observed labels, neighbour edges, and repeats by name."""
    words, labels, near, groups = [], [], [], {}
    ordered, at = sorted(spans, key=lambda s: s[1]), 0
    for m in _WORD.finditer(text):
        start, end = m.span()
        end -= len(m[0]) - len(m[0].rstrip(".)")) if m[0][0] != "(" else len(m[0]) - len(m[0].rstrip("."))
        if end <= start:
            continue
        while at < len(ordered) and ordered[at][2] <= start:
            at += 1
        around = [s for s in ordered[at:at + LABELS] if s[1] < end and start < s[2]]
        i = len(words)
        if words and start - words[-1][1] <= 2:
            near.append((i - 1, i))
        word = text[start:end]
        same = re.sub(r"[^a-z0-9@]", "", word.lower())
        names = {same}
        if around and around[0][0] in ("card", "phone") and around[0][2] <= end:  # the last word of a number
            names.add(_digits(text[around[0][1]:around[0][2]])[-LAST_DIGITS:])
        elif len(same) > LAST_DIGITS and same.isdigit():
            names.add(same[-LAST_DIGITS:])
        for name in names:
            groups.setdefault(name, []).append(i)
        words.append((start, end, _shape(word)))
        labels.append(KINDS.index(around[0][0]) if around else OTHER)
    return words, np.array(labels, dtype=np.int64), near, {n: g for n, g in groups.items() if len(g) > 1}


def skip_edges(labels: np.ndarray, groups: dict[str, list[int]]) -> list[tuple[int, int]]:
    """Edges from one word of each group, an observed one if there is any, to all others."""
    edges = {}
    for group in groups.values():
        first = next((i for i in group if labels[i] != OTHER), group[0])
        edges |= {(min(first, i), max(first, i)): None for i in group if i != first}
    return list(edges)


def carried(labels: np.ndarray, groups: dict[str, list[int]]) -> np.ndarray:
    """``labels`` with those of found words given to all their repeats, if what repeats is long enough to be no chance."""
    out = labels.copy()
    for name, group in groups.items():
        found = next((labels[i] for i in group if labels[i] != OTHER), OTHER)
        if len(name) >= LAST_DIGITS and found != OTHER:
            out[[i for i in group if labels[i] == OTHER]] = found
    return out


class Field:
    """Log potentials of the shapes' labels and of both kinds of edge, from a table of counts."""

    def __init__(self, counts: np.ndarray):
        shapes = counts[:SHAPES] + 0.5 * np.eye(LABELS)[OTHER] + 0.05
        self.shape = np.log(shapes / shapes.sum(1, keepdims=True))
        self.near, self.skip = map(self._edge, (counts[NEIGHBOUR:SKIP], counts[SKIP:SKIP + LABELS]))

    @staticmethod
    def _edge(pairs: np.ndarray) -> np.ndarray:
        pairs = pairs + pairs.T + 1.0 + 3.0 * np.eye(LABELS)
        ends = pairs.sum(1)
        return np.log(pairs * pairs.sum() / np.outer(ends, ends))

    def beliefs(self, words, labels: np.ndarray, near, groups) -> np.ndarray:
        """Label probabilities of every word; words with an observed label keep it.

        Messages are passed until they no longer change. Steps get smaller, so that this ends on any graph.
        """
        skip = skip_edges(labels, groups)
        own = self.shape[[w[2] for w in words]].copy()
        seen = labels != OTHER
        own[seen] = np.where(np.arange(LABELS) == labels[seen, None], 0.0, -30.0)
        edges = np.array([*near, *skip], dtype=np.int64).reshape(-1, 2)
        ends = np.concatenate([edges, edges[:, ::-1]])  # every edge sends both ways
        bond = np.concatenate([np.repeat([self.near, self.skip], [len(near), len(skip)], axis=0)] * 2)
        sent = np.zeros((len(ends), LABELS))
        back = np.roll(np.arange(len(ends)), len(edges))
        total, turn, done = own, 0, not len(ends)
        while not done:
            what = total[ends[:, 0]] - sent[back]
            new = np.logaddexp.reduce(what[:, :, None] + bond, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            turn += 1
            change = min(0.5, 10 / turn) * (new - sent)
            done = np.abs(change).max() < 1e-3
            sent = sent + change if not done else new
            total = own.copy()
            np.add.at(total, ends[:, 1], sent)
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def _rows_to_read(batch: pa.RecordBatch, text: str) -> np.ndarray:
    """Rows whose text holds a digit or ``@`` at all."""
    raw, offsets = text_bytes(batch[text])
    held = np.concatenate([[0], np.cumsum(_HOLDS[raw])])
    return np.flatnonzero(held[offsets[1:]] > held[offsets[:-1]])


def train(docs: DataFrame, text: str = "text") -> Field:
    """Count shapes and edge labels over all documents; the table of counts has a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((SKIP + LABELS, LABELS), dtype=np.int64)
        for whole in batches:
            for batch in text_slices(whole, text):
                for row in _rows_to_read(batch, text).tolist():
                    said = batch[text][row].as_py()
                    words, labels, near, groups = graph(said, pattern_spans(said))
                    labels = carried(labels, groups)
                    skip = [pair for group in groups.values() for pair in zip(group, group[1:])]
                    if words:
                        np.add.at(counts, ([w[2] for w in words], labels), 1)
                    for first, edges in ((NEIGHBOUR, near), (SKIP, skip)):
                        if edges:
                            a, b = np.array(edges).T
                            np.add.at(counts, (first + labels[a], labels[b]), 1)
        at, label = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (at, label, counts[at, label]))), names=["at", "label", "n"])

    counts = np.zeros((SKIP + LABELS, LABELS))
    for row in docs.select(text).mapInArrow(count, "at long, label long, n long") \
            .groupBy("at", "label").agg(F.sum("n").alias("n")).collect():
        counts[row["at"], row["label"]] = row["n"]
    return Field(counts)


def find_personal_data(docs: DataFrame, field: Field | None = None, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """(key, spans) per row of ``docs``: kind, start, end of all personal data.

    ``spans`` holds the patterns' matches under their kinds, and what the field adds under ``field_`` and
    the kind. Without ``field``, one is trained on ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or train(docs, text))

    def find(batch: pa.RecordBatch) -> list[list[tuple[str, int, int]]]:
        out: list[list[tuple[str, int, int]]] = [[] for _ in range(batch.num_rows)]
        for row in _rows_to_read(batch, text).tolist():
            said = batch[text][row].as_py()
            spans = out[row] = pattern_spans(said)
            words, labels, near, groups = graph(said, spans)
            if words and (labels == OTHER).any():
                sure = shared.value.beliefs(words, labels, near, groups)
                best = sure.argmax(1)
                for i in np.flatnonzero((labels == OTHER) & (best != OTHER) & (sure.max(1) >= SURE)).tolist():
                    spans.append((f"field_{KINDS[best[i]]}", words[i][0], words[i][1]))
        return out

    return map_spans(docs, find, key, text)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many pattern matches of each kind, a digest of their spans, and all spans.

    Spans that the field adds carry the plain kind in ``spans``.
    """
    base = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    plain = F.transform("spans", lambda s: F.struct(F.replace(s["kind"], F.lit("field_"), F.lit("")).alias("kind"),
                                                    s["start"].alias("start"), s["end"].alias("end")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(joined(base, KINDS, False), 256).alias("base_sha256"),
        joined(plain, KINDS, False).alias("spans"))
