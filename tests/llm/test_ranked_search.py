"""Ranked lexical search against a plain calculation over all documents."""

import math
import random
import re

from topomend.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, queries, top=10):
    """Every score of every document, from the definition."""
    counts = [(i, terms(text)) for i, text in docs]
    held = [set(t) for _, t in counts]
    n_docs, total = sum(bool(t) for t in held), sum(len(t) for _, t in counts)
    out = []
    for item, text in set(queries):
        scores = []
        for (i, found), own in zip(counts, held):
            score = 0
            for t in set(terms(text)) & own:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in h for h in held) + 1)))
                score += weight * (10**9 * found.count(t) // (1000 * found.count(t) + 8 * (10 + 90 * len(found) * n_docs // total)))
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def search(spark, docs, queries, **options):
    docs = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame([(*r, "x") for r in queries], "item_id long, text string, rank string")
    found = ranked_search.search_documents(docs, queries, **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


def test_search_equals_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)  # several blocks of queries
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)] + ["Été", "ÉTÉ", "naïve", "東京"]
    usual = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, usual, k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1].upper()) for i in range(12)]  # ties
    docs += [(7, docs[7][1]), (None, docs[7][1]), (None, "W3,w3;w3"), (2000, None), (2001, ""), (2002, "+-*/"), (2003, "w1 " * 50_000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(30)]
    queries += [(30, None), (31, "..."), (32, "unknown"), (33, docs[7][1]), (33, docs[7][1]), (33, "w5")]
    assert search(spark, docs, queries) == ranked(docs, queries)
    assert search(spark, docs[:30], queries, top=3) == ranked(docs[:30], queries, top=3)


def test_search_of_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == search(spark, [(1, "a")], []) == search(spark, [(1, "a")], [(1, None)]) == []
