"""Periodic runs, common lines and whitening against brute force, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pkgtrace.llm import common_lines, jobs, periodic_runs, whitening


def runs_of(words: list, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, by comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> list[str]:
    words = [str(rng.randrange(rng.choice([1, 2, 3, 9]))) for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least", [(24, 3), (4, 2), (1, 2), (7, 3)])
def test_runs_equal_those_by_comparison(least):
    rng = random.Random(4)
    for _ in range(150):
        texts = [[w.encode() for w in repetitive(rng)] for _ in range(rng.randint(0, 6))]
        expected = [(i, *run) for i, words in enumerate(texts) for run in runs_of(words, *least)]
        assert [tuple(r) for r in periodic_runs.find_runs(texts, *least).tolist()] == expected


def test_run_report_of_odd_documents(spark):
    rng = random.Random(8)
    long_one = " ".join(f"w{i}" for i in range(30_000)) + " again and" * 40_000
    texts = [" ".join(repetitive(rng)) for _ in range(60)] + [None, "", " \t\n", "x\x0b" * 24, "x " * 23, long_one]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a b c " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1)).repartition(3)
    expected = Counter()
    for doc, text in rows:
        words = (text or "").split()
        runs = [(30_000, 80_000, 2)] if text == long_one else runs_of(words, 24, 3)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        expected[doc, len(runs), *best] += 1
    report = jobs.run_report(docs).collect()
    assert Counter((r.doc_id, r.n_runs, r.start, r.length, r.period) for r in report) == expected
    collapsed = {r.doc_id: r.collapsed for r in periodic_runs.collapse_runs(docs).collect()}
    assert collapsed[None] == "a b c" and collapsed[60] == "" and collapsed[65].endswith("w29999 again and")
    assert jobs.run_report(docs.limit(0)).count() == 0


def test_line_table_counts_its_lines_only():
    rng = np.random.default_rng(2)
    for size in (0, 1, 2, 500, 40_000):
        keys = np.unique(rng.integers(1, 2 ** 63, size).astype(np.uint64))
        counts = rng.integers(1, 2 ** 33, len(keys))
        table = common_lines.LineTable.build(keys, counts)
        assert len(table.prints) == len(keys)
        assert (table.documents(keys) == np.minimum(counts, 2 ** 32 - 1)).all()
        assert not table.documents(np.setdiff1d(rng.integers(1, 2 ** 63, 9_000).astype(np.uint64), keys)).any()


@pytest.mark.parametrize("per_shard, held, min_chars", [(common_lines.LINES_PER_SHARD, 16, 1), (3, 1, 4)])
def test_common_lines_go_and_no_others(spark, monkeypatch, per_shard, held, min_chars):
    monkeypatch.setattr(common_lines, "SHARDS_HELD", held)
    rng = random.Random(6)
    lines = [f"{pad}{word}{pad}" for word in ("Home", "hOME", "É", "é", "All rights reserved", "ok", "", " x", "日本語です")
             for pad in ("", " ", "\t\x0b")] + [f"line {i}" for i in range(40)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(80)]
    texts += [None, "", "\n\n", "home\r\nHOME", "home\n" * 50_000, texts[0], texts[0]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("kept", F.lit(1)).repartition(4)
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\r\x0b\x0c"))
    found = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    expected = {}
    for doc, text in enumerate(texts):
        every = (text or "").split("\n")
        kept = [line for line in every if len(key(line)) < min_chars or found[key(line)] < 10]
        expected[doc] = len(every), len(every) - len(kept), "\n".join(kept)
    index = common_lines.index_common_lines(docs, min_chars=min_chars, lines_per_shard=per_shard)
    assert (index.shards > 1) == (per_shard == 3)
    got = common_lines.drop_common_lines(docs, index).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept) for r in got} == expected
    assert sum(dropped > 0 for _, dropped, _ in expected.values()) > 20
    none = docs.limit(0)
    assert common_lines.drop_common_lines(none, common_lines.index_common_lines(none)).count() == 0


@pytest.mark.parametrize("size, rank, wanted", [(1, 1, 3), (5, 2, 4), (12, 12, 12), (30, 3, 16), (8, 0, 3), (64, 64, 16)])
def test_components_equal_a_full_decomposition(size, rank, wanted):
    factors = np.random.default_rng(size).standard_normal((size, rank))
    matrix = factors @ factors.T
    values, vectors = whitening.largest_components(matrix, wanted)
    expected, directions = np.linalg.eigh(matrix)
    assert len(values) == min(rank, wanted)
    np.testing.assert_allclose(values, expected[::-1][:len(values)], rtol=1e-10)
    np.testing.assert_allclose(np.abs((directions[:, ::-1][:, :len(values)] * vectors).sum(axis=0)), 1, rtol=1e-9)


def test_components_of_equal_eigenvalues():
    assert whitening.largest_components(np.diag([5, 5, 5, 5, 1.0, 1, 0, 0]), 5)[0] == pytest.approx([5, 5, 5, 5, 1])
    assert whitening.largest_components(np.eye(20), 7)[0] == pytest.approx([1] * 7)


def test_whitened_vectors_far_from_zero(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((400, 6)) * [90, 60, 50, 8, 5, 2]).round().astype(int) + 10 ** 6
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(None, rows[0][1]), (1, rows[1][1]), (900, None), (901, []), (902, [None, *rows[0][1][1:]])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").withColumn("whitened", F.lit("x"))
    got = jobs.whitened_components(table, 4).collect()
    assert Counter(r.vec_id for r in got) == Counter({**{i: 4 for i in range(400)}, 1: 8, None: 4})
    fit = np.unique(vectors, axis=0)
    centred = (len(fit) * vectors - fit.sum(axis=0))
    assert {r.vec_id: r.deviation for r in got if r.vec_id is not None} == dict(enumerate((centred ** 2).sum(axis=1).tolist()))
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    plain = centred / len(fit) @ directions[:, ::-1] / np.sqrt(values[::-1])
    for r in got:
        assert abs(r.whitened) == pytest.approx(abs(plain[r.vec_id or 0, r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9 and r.n == len(fit)


def test_vectors_without_use_or_spread(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0]), (3, [float("nan"), 1.0])], "vec_id long, embedding array<double>")
    model = whitening.fit(whitening.distinct_vectors(same), 2)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[], []]
    assert whitening.fit(whitening.distinct_vectors(same.filter("vec_id = 3")), 2) is None
    assert jobs.whitened_components(same.filter("vec_id = 3")).count() == 0
