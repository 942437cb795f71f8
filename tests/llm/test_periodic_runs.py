"""Periodic runs against a plain search for every period."""

import hashlib
import random

import pytest

from topomend.llm import periodic_runs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(text):
    """Runs (start, length, period) by start, then period, and the text with one period of each."""
    words = (text or "").encode().split()
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    runs = sorted((s, q, length) for (s, length), q in found.items())
    dropped = {i for s, q, length in runs for i in range(s + q, s + length)}
    return [(s, length, q) for s, q, length in runs], b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def thue_morse(n):
    return [("a", "b")[i.bit_count() % 2] for i in range(n)]


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def sample():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "A a A a A a a a", "é é\vé é é\x0cé", "a b " * 4, "a b " * 4 + "a"]
    texts += [" ".join(thue_morse(3000)), " ".join(fibonacci(700)), "w " * 4000, ("x y z " * 2 + "x y ") * 100]
    for _ in range(300):
        words = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randrange(0, 60))
        for _ in range(rng.randrange(4)):
            words += rng.choices("abcdefgh", k=rng.choice([1, 2, 3, 7, 20])) * rng.randrange(1, 9)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("pairs", [1 << 20, 8])
def test_runs_equal_plain_search(spark, monkeypatch, pairs):
    monkeypatch.setattr(periodic_runs, "PAIRS", pairs)
    texts = sample() if pairs > 8 else sample()[:9] + sample()[-60:]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(4)
    for row in periodic_runs.periodic_runs(docs).collect():
        runs, left = brute_force(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        assert row.collapsed_sha256 == sha(left)
        assert row.runs_sha256 == sha("".join("%d,%d,%d\n" % r for r in runs))


def test_report_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a c c c c c c c d d d d d d d"), (None, "a b"), (None, "a b"), (2, None)],
                                 "doc_id long, text string")
    found = sorted(map(tuple, periodic_runs.runs_report(docs).collect()), key=lambda r: str(r[0]))
    assert found[0][:6] == (1, 3, 9, 7, 1, 7000)
    assert found[1] == (2, 0, None, None, None, None, sha(""), sha(""))
    assert found[2] == found[3] == (None, 0, None, None, None, None, sha(""), sha("a b"))
    assert periodic_runs.runs_report(docs.limit(0)).count() == 0


def test_a_long_repetitive_text_takes_no_quadratic_time(spark):
    docs = spark.createDataFrame([(1, "a b c " * 100_000)], "doc_id long, text string")
    assert periodic_runs.runs_report(docs).first()[1:6] == (1, 0, 300_000, 3, 100_000_000)
