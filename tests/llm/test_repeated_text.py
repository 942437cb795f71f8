"""Repeated passages against a plain count of all strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from topomend.llm import repeated_text


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def sample(length):
    rng = random.Random(length)
    letters = "abcdefghij é東"
    make = lambda n: "".join(rng.choices(letters, k=n))
    shared = [make(n) for n in (length // 2, length - 1, length, length + 5, 3 * length)]
    texts = [None, "", make(length - 1), "a" * length, "a" * (length + 1), "b" * 6000, "ab" * 2000]
    for _ in range(90):
        parts = [make(rng.randrange(3 * length)) for _ in range(rng.randrange(4))]
        parts += rng.choices(shared, k=rng.randrange(4))
        rng.shuffle(parts)
        texts.append("".join(parts))
    edited = shared[-1] * 2
    for _ in range(40):  # near copies
        at = rng.randrange(len(edited))
        texts.append(edited[:at] + make(3) + edited[at + 2:])
    return texts + texts[20:24] + [texts[30]] * 5


@pytest.mark.parametrize("length,kinds", [(40, 2048), (64, 3), (400, 2048)])
def test_removed_bytes_equal_a_plain_count(spark, monkeypatch, length, kinds):
    monkeypatch.setattr(repeated_text, "KINDS", kinds)  # 3: pieces are cut up again, as very common ones are
    texts = sample(length)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, body string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in repeated_text.repeated_text_report(docs, length).collect()}
    for i, expected in enumerate(plain(texts, length)):
        assert found[i] == expected, (i, texts[i])


@pytest.mark.parametrize("kinds", [2048, 0])
def test_periodic_text_repeats_itself(spark, monkeypatch, kinds):
    monkeypatch.setattr(repeated_text, "KINDS", kinds)
    make = lambda n: "".join(random.Random(n).choices("abcdefghij ", k=n))
    texts = ["-" * 400, "=" * 401, make(500) + "*" * 450 + make(501), "x" + make(30) * 15, make(150) * 4 + "y", make(350) * 3, make(700) * 2,
             make(900), "+" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in repeated_text.repeated_text_report(docs).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, 400)


def test_common_prefixes_stop_at_the_length():
    rng = np.random.default_rng(2)
    for length in (2, 5, 9):
        text = np.append(rng.integers(97, 100, 500), repeated_text._END).astype(np.uint8)
        data = text.tobytes()
        strings = [data[i:i + length] for i in range(len(data) - length)]
        seen = Counter(strings)
        assert repeated_text.repeated_starts(text, length)[:len(strings)].tolist() == [seen[s] > 1 for s in strings]


def test_ids_do_not_matter_and_sections_join(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SECTION", 100)
    text = "".join(random.Random(1).choices("abcdef ", k=1500))
    docs = spark.createDataFrame([(None, text), (None, "x" + text[300:900]), (5, None), (5, "short")], "doc_id long, text string")
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    start, strings, *_ = repeated_text.cut_pieces(raw, np.array([0, len(raw)]), 400, 134)
    assert start[0] == 0 and (start[1:] == start[:-1] + strings[:-1]).all() and start[-1] + strings[-1] == 1101
    found = sorted((r.n_bytes, r.n_removed, r.n_spans) for r in repeated_text.repeated_text_report(docs).collect())
    assert found == [(0, 0, 0), (5, 0, 0), (601, 600, 1), (1500, 600, 1)]
    assert repeated_text.repeated_text_report(docs.limit(0)).count() == 0
