"""Operators that compare rows: copies, near copies, mixing, archives, vectors and text scores."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topomend.llm import bit_slices, class_model, exact_copies, near_copies, source_mix, web_archive
from topomend.session import new_work_dir


def test_exact_copies(spark):
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "A"), (None, "b"), (None, "only"), (9, "a" * 100_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, kept string")
    found = {(r.doc_id, r.text): (r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies_within(docs).collect()}
    assert found == {(1, "a"): (3, 2, False), (2, "b"): (2, 2, True), (3, "a"): (3, 2, True), (4, None): (5, 2, False),
                     (5, ""): (5, 2, True), (6, "A"): (6, 1, True), (None, "b"): (2, 2, False), (None, "only"): (None, 1, True),
                     (9, "a" * 100_000): (9, 1, True)}
    assert exact_copies.copies_report(docs.limit(0)).count() == 0


def test_slot_index_is_minimal_and_perfect():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), dtype=np.uint8)
    index = exact_copies.SlotIndex(digests)
    assert sorted(index.slots(digests).tolist()) == list(range(5000))


def brute_groups(rows, words, least):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("words,least,leaf", [(3, Fraction(9, 10), 3072), (5, Fraction(4, 5), 3)])
def test_near_copies_equal_brute_force(spark, monkeypatch, words, least, leaf):
    monkeypatch.setattr(near_copies, "LEAF", leaf)  # 3: regions are divided as large ones are
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(300)]
    common = rng.choices(vocabulary, k=60)
    rows, n = [(0, None), (1, " "), (2, "one two"), (3, "One  TWO"), (4, "one"), (5, "w " * 20_000)], 6
    for size in (12, 40, 100, 100, 160):
        base = rng.choices(vocabulary, k=size)
        for edits in (0, 0, 1, 1, 2, 3, 4, 6, 8, 12, 12):
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((n, " ".join(text + common * (edits % 2))))
            n += 1
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, least).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, words, least)


def test_linked_sets_share_a_cell_and_pass_its_sketches():
    rng, least = np.random.default_rng(5), Fraction(4, 5)
    for size in [*range(1, 40), 90, 400, 5000]:
        own = rng.integers(1, 1 << 62, size, dtype=np.uint64)
        other = rng.integers(1, 1 << 62, size, dtype=np.uint64)
        lost = (size - 1) // 9 if size % 2 else size // 5  # replace a ninth, or only leave out a fifth
        pair = [np.unique(own), np.unique(np.concatenate([own[lost:], other[:lost if size % 2 else 0]]))]
        sizes = np.array([len(x) for x in pair])
        grams = np.concatenate(pair)
        names, counts = near_copies.cells(grams, sizes, least)
        assert set(names[:counts[0]]) & set(names[counts[0]:])
        a, b = near_copies.possible_links(np.zeros(2, np.int64), sizes, *near_copies.sketches(grams, sizes), least)
        assert (a.tolist(), b.tolist()) == ([0], [1])
        apart = np.concatenate([pair[0], other])
        sizes = np.array([len(pair[0]), size])
        a, _ = near_copies.possible_links(np.zeros(2, np.int64), sizes, *near_copies.sketches(apart, sizes), least)
        assert size < 40 or size > 400 or not len(a)


def test_near_copies_of_an_empty_table(spark):
    assert near_copies.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("shares", [{"a": 1}, {"a": 3, "b": 3, "c": 1}, {"a": 500, "b": 333, "c": 166, "d": 1}])
def test_schedule_stays_within_one_block(shares):
    done, period = Counter(), sum(shares.values())
    for source, block, release, deadline, slot in source_mix.fair_schedule(shares):
        assert release <= slot < deadline and block == done[source]
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * w / period) < 1 for s, w in shares.items())
    assert done == shares


def test_mixed_order_has_the_target_shares(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("source"),
                                    F.repeat(F.lit("x"), (F.col("id") % 7).cast("int") * 10).alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(None, None, None), (1, "c", "y" * 50_000)],
                                                        "doc_id long, source string, text string"))
    rows = source_mix.mix_sources(docs, {"a": 1, "b": 1}, block_chars=500).orderBy("slot", "place").collect()
    assert len(rows) == 3002
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(r.text or "")
        if r.source in ("a", "b") and sizes["b"] < 25_000:
            assert abs(sizes["a"] - sizes["b"]) <= 2 * (500 + 60)
    assert source_mix.mixing_plan(docs.limit(0)).count() == 0


def test_every_source_stays_within_a_block_of_its_exact_share(spark):
    counts = [(f"s{i}", 4 + i // 8) for i in range(300)] + [("large", 4000)]
    docs = spark.createDataFrame(counts, "source string, n int").select("source", F.explode(F.sequence(F.lit(1), "n")).alias("k")) \
        .select(F.xxhash64("source", "k").alias("doc_id"), "source", F.repeat(F.lit("x"), 100).alias("text"))
    rows = source_mix.mix_sources(docs, source_mix.tempered_shares(docs), block_chars=100).collect()
    weights = {s: n ** 0.5 for s, n in Counter(r.source for r in rows).items()}
    whole = sum(weights.values())
    assert len(weights) == 301 and len({r.slot for r in rows}) == len(rows) == docs.count()
    for r in rows:
        share = weights[r.source] / whole
        assert r.block / share - 1 < r.slot + 1e-6 and r.slot < (r.block + 1) / share + 1


def test_archives_round_trip(spark):
    inner = "WARC/1.0\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\nWARC/1.0\r\nContent-Length: 99999\r\n\r\n"
    pages = [(1, "u", "x" * 200), (2, "u\nv", "x" * 200), (3, None, inner * 3), (4, "u", None), (5, "", "é" * 60),
             (None, "u", "x" * 200), (7, "u", "short"), (8, "u", "short"), (9, "u", "WARC/1.0\r\n"), (10, "u", "z" * 300_000)]
    path = new_work_dir(spark, "test-archives")
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    rows = {r.page_id: r for r in web_archive.read_archives(spark, path).collect()}
    assert set(rows) == {p for p, _, _ in pages}
    for page, _, html in pages:
        raw = (html or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    assert {p: r.refers_to for p, r in rows.items() if r.record_type == "revisit"} == {2: 1}


def test_archives_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.archive_round_trip(empty).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 5)).round(1).tolist() + [[0.5] * 5] * 30
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (1000, [1.0, None, 1.0, 1.0, 1.0]), (1100, [float("nan")] * 5),
                                                      (1200, []), (None, [1.0] * 5), (1300, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in bit_slices.nearest_by_product(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    assert sorted(found) == list(range(0, 730, 100))
    for q, best in found.items():
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(scores)), -scores)).tolist() if i != q][:10]
        assert best == [(i, scores[i]) for i in order]
    assert bit_slices.nearest_by_product(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_products_of_large_components(spark):
    rng = random.Random(8)
    rows = [(i, [rng.uniform(-1, 1) * 10 ** rng.choice([0, 3, 6]) for _ in range(4)]) for i in range(1, 60)]
    rows += [(100, [1.0, -2.0, 0.5, 3e5]), (200, [-3e5, 0.1, 0.2, 0.3]), (61, [0.0, 0.0, 0.0, 3e5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    for q in (100, 200):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        found = bit_slices.nearest_by_product(table, F.col("vec_id") == q).orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in found] == best
    for huge, message in ((1e9, "vectors 100 and"), (1e300, "too large")):
        more = table.unionByName(spark.createDataFrame([(62, [0.0, 0.0, 0.0, huge * 1e3])], table.schema))
        with pytest.raises(Exception, match=message):
            bit_slices.nearest_by_product(more, F.col("vec_id") == 100).collect()


def test_exact_copies_with_the_largest_ids(spark):
    top = 2 ** 63 - 1
    docs = spark.createDataFrame([(top, "a"), (top - 1, "a"), (top - 2, "b"), (-top, "b")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_copies.copies_report(docs).collect()} == {
        (top, top), (top - 1, top), (top - 2, top - 2), (-top, top - 2)}


def test_text_scores(spark):
    rng = random.Random(1)
    nouns, verbs = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choice((nouns, verbs)[k % 2]) for k in range(30))) for i in range(400)]
    rows += [(1000, None), (1000, ""), (None, "NEW Words n1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = class_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(rows)
    counts = Counter(w for i, t in rows if i is not None and i % 5 for w in [*t.split(), "\n"])
    total, texts = sum(counts.values()), dict(rows)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 1000 and not r.learnt]
    for r in held:
        words = [*texts[r.doc_id].split(), "\n"]
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.n_tokens == len(words) and r.train_tokens == total
    # Words of two kinds take turns, which single words can't tell.
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert class_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in class_model.score_texts(docs.limit(3), F.lit(False)).collect())


def test_rare_words_get_a_class_by_their_neighbours(spark):
    # More nouns and verbs than there are words with a unit of their own, with endings that say nothing.
    rng = np.random.default_rng(8)
    word = lambda kind: f"{kind}{rng.integers(1500)}x"
    texts = [" ".join(f"the {word('n')} will {word('v')}" for _ in range(40)) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = [r for r in class_model.score_texts(docs, F.col("doc_id") % 7 != 2).collect() if not r.learnt]
    # Two of four words are certain, and the others are one of 1,500 each.
    ideal = -2 * 40 * math.log10(1500)
    assert len(held) == 100 and all(1.12 * ideal < r.score < 0.98 * ideal for r in held)


def test_best_class_is_the_one_with_the_highest_likelihood():
    rng = np.random.default_rng(5)
    n = class_model.CLASSES
    pairs, beside = rng.integers(0, 900, (n, n)).astype(float), rng.integers(0, 4, (20, 2 * n)).astype(float)
    size = pairs.sum(0) + n / 2
    want = [max(range(n), key=lambda c: sum(row[g] * math.log((pairs[g, c] + 0.5) / size[c])
                                            + row[n + g] * math.log((pairs[c, g] + 0.5) / size[c]) for g in range(n))) for row in beside]
    assert class_model.best_classes(beside, pairs).tolist() == want


def test_only_shared_cells_stay_however_rows_are_batched():
    rng = np.random.default_rng(4)
    rows = sorted(map(tuple, rng.integers(0, 40, (120, 2)).tolist())) + [(50, 1)] * 5 + [(51, 1), (51, 1), (51, 2), (51, 2)]
    expected = sorted({r for r in rows if len({i for c, i in rows if c == r[0]}) > 1})
    for size in (1, 2, 3, 7, 500):
        cut = [rows[i:i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array([r[i] for r in part], pa.int64()) for i in (0, 1)], names=["cell", "set_id"])
                   for part in cut]
        found = pa.Table.from_batches(near_copies.shared_cells(iter(batches))).to_pydict()
        assert list(zip(found["cell"], found["set_id"])) == expected
