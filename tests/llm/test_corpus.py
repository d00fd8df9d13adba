"""Operators that compare documents with each other, against brute force on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from pkgtrace.llm import repeated_text, sharding, simhash, warc
from pkgtrace.llm.suffix_order import suffix_order


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    passage, long_one = sentence(rng, 70), sentence(rng, 400)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [f"{sentence(rng, 20)} {passage} {sentence(rng, 9)}" for _ in range(12)]
    texts += [long_one.replace(word, "changed", 1) for word in long_one.split()[5:300:25]]
    texts += [long_one] * 3 + ["ab" * 300, "ab" * 150 + "c", "x" * 199, "x" * 200, "", "  ", None, None, passage, passage[:250]]
    return [*enumerate(texts), (3, texts[3]), (None, sentence(rng, 50))]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string").withColumn("kept", F.lit(1)).repartition(5)


def test_suffix_order_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 15))]
        assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 2])
def test_repeated_passages_go_and_nothing_else(docs, corpus, crowd):
    found = Counter(w for _, t in corpus for b in [(t or "").encode()] for w in (b[i:i + 200] for i in range(len(b) - 199)))
    expected = Counter()
    for doc, text in corpus:
        raw = (text or "").encode()
        gone = {i + k for i in range(len(raw) - 199) if found[raw[i:i + 200]] > 1 for k in range(200)}
        edges = tuple(i for i in range(len(raw) + 1) if (i in gone) != (i - 1 in gone))
        expected[doc, bytes(c for i, c in enumerate(raw) if i not in gone), edges] += 1
    got = repeated_text.remove_repeated(docs, crowd=crowd).select("doc_id", "kept", "removed").collect()
    assert Counter((r.doc_id, bytes(r.kept), tuple(r.removed)) for r in got) == expected
    assert len({e for _, _, e in expected}) > 10


def test_text_without_repeats_keeps_the_columns(docs):
    left = repeated_text.without_repeated(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert left.filter("text IS NULL").count() == 2
    assert repeated_text.without_repeated(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_near_duplicates_equal_all_pairs(docs, corpus, distance):
    prints = [simhash.fingerprint(t or "", 3) for _, t in corpus]
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(corpus, group) if h == g and d is not None), default=None) for g in group}
    expected = Counter((d, smallest[g]) for (d, _), g in zip(corpus, group))
    got = simhash.near_duplicate_groups(docs, max_distance=distance).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == expected
    if distance == 3:
        assert simhash.one_per_group(docs).count() == len(set(group))
        assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_links_of_a_crowded_neighbourhood(spark):
    """Thousands of fingerprints around one: connected as by all pairs, without listing them."""
    rng = np.random.default_rng(3)
    flips = rng.integers(0, 64, (2000, 2))
    bits = np.unique(np.uint64(0x123456789ABCDEF0) ^ (np.uint64(1) << flips[:, 0].astype(np.uint64))
                     ^ (np.uint64(1) << flips[:, 1].astype(np.uint64)))
    prints = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "simhash long")
    links = simhash.similar_fingerprints(prints).collect()
    parent = {int(b): int(b) for b in bits.view(np.int64)}
    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        parent[root(a)] = root(b)
    assert len({root(x) for x in parent}) == 1 and len(links) < 40 * len(bits)


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") * 37 % 1000 + 8).alias("size"),
                                      F.lit("x").alias("shard"))
    placed = sharding.shard_evenly(rows, F.col("size"), 24)
    assert placed.columns == ["doc_id", "size", "shard", "slot"]
    shards = placed.groupBy("shard").agg(F.sum("size").alias("s"), F.count("*").alias("n"), F.max("slot").alias("m"),
                                         F.min("slot").alias("l"), F.count_distinct("slot").alias("d")).collect()
    assert len(shards) == 24 and all(r.l == 0 and r.m == r.n - 1 == r.d - 1 for r in shards)
    assert max(r.s for r in shards) - min(r.s for r in shards) <= 0.003 * sum(r.s for r in shards) / 24 + 2 * 1008


def test_shards_of_odd_tables(spark):
    few = spark.createDataFrame([(1, 5), (1, 5), (None, None), (2, 0), (3, 900)], "doc_id long, size long")
    assert sharding.shard_evenly(few, F.col("size"), 4).count() == 5
    assert sharding.shard_evenly(few.limit(0), F.col("size"), 4).count() == 0


def test_shards_keep_columns_of_any_name(spark):
    names = ["_n", "_position", "_in_shard", "_in_bin", "_before", "_shard", "_bin", "_row", "position", "size"]
    rows = spark.range(50).select(F.col("id").alias("doc_id"), *[(F.col("id") * 100 + i).alias(n) for i, n in enumerate(names)])
    placed = sharding.shard_evenly(rows, F.lit(1), 4)
    assert placed.columns == ["doc_id", *names, "shard", "slot"]
    assert all(r[n] == r.doc_id * 100 + i for r in placed.collect() for i, n in enumerate(names))


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("x"), 50).alias("html"))
    archives = warc.write_archives(pages.repartition(12), str(tmp_path))
    tasks = warc.read_archives(archives).groupBy(F.spark_partition_id()).count().count()
    assert archives.count() > 4 and tasks > 2


def test_archives_give_the_pages_back(spark, tmp_path):
    rng = random.Random(2)
    same, short = sentence(rng, 400), "é" * 499
    html = [same, same, same, short, short, "", None, *(sentence(rng, 300) for _ in range(60))]
    rows = [(i, f"https://site.example/{i}", h) for i, h in enumerate(html)] + [(None, None, same), (2, "again", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(pages, str(tmp_path))
    got = warc.read_archives(archives).collect()
    assert Counter((r.page_id, r.payload_bytes) for r in got) == Counter((i, len((h or "").encode())) for i, _, h in rows)
    for r in got:
        revisit = r.payload_bytes >= 1000 and r.page_id in (0, 1, None)
        assert (r.record_type, r.refers_to) == (("revisit", 2) if revisit else ("response", None))
        assert revisit and r.html is None or r.html == ((html[r.page_id] if r.page_id is not None else same) or "")
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_a_task_with_several_archives_writes_every_page(spark, tmp_path):
    html = F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), warc.SAMPLE_BYTES // 4))
    pages = spark.range(0, 18, 1, 1).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), html.alias("html"))
    archives = warc.write_archives(pages.coalesce(1), str(tmp_path), archive_bytes=warc.SAMPLE_BYTES)
    assert [r.records for r in archives.orderBy("path").collect()] == [4, 4, 4, 4, 2]
    assert sorted(r.page_id for r in warc.read_archives(archives).select("page_id").collect()) == list(range(18))


def test_damaged_records_are_errors():
    record = warc._record(1, "u", "text", "00" * 20, None, "2024-01-01T00:00:00Z")
    warc.parse_record(record)
    for damaged in (record[:-1], record.replace(b"text", b"tent"), record.replace(b"WARC/1.1", b"WARC/9"), b""):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    import io
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.frames(io.BytesIO(zstandard.ZstdCompressor().compress(record)[:-5])))
