"""Positions, running maxima and summaries on tables that span many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pkgtrace.functions.keys import casefold
from pkgtrace.operators.attempts import epoch_seconds, manifest_anomalies
from pkgtrace.operators import ordinal
from pkgtrace.operators.ordinal import group_ordinal

ROWS = 60_000


@pytest.fixture
def many_partitions(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    for key, value in before.items():
        spark.conf.set(key, value)


def test_every_row_gets_its_position(many_partitions):
    rows = many_partitions.range(0, ROWS, numPartitions=16).select(
        (F.col("id") * 7919 % ROWS).alias("n"), F.repeat(F.lit("x"), 200).alias("wide"))
    placed = group_ordinal(rows, [], ["n"], "position")
    assert placed.filter(F.col("position") == F.col("n") + 1).count() == ROWS == placed.count()


def test_positions_within_groups_and_null_groups(many_partitions):
    rows = many_partitions.range(1000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"), "id")
    placed = group_ordinal(rows, ["g"], ["id"])
    assert placed.filter(F.col("ordinal") == F.floor(F.col("id") / 3) + 1).count() == 1000


def test_ordered_manifest_has_no_late_rows(many_partitions):
    manifest = many_partitions.range(ROWS).select(
        F.col("id").alias("attempt_seq"), F.lit("r1").alias("round"),
        F.date_format(F.timestamp_seconds(F.col("id") + 1_700_000_000), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp_utc"),
        F.lit("registry").alias("source"), F.lit("").alias("local_archive"), F.lit("0").alias("returncode"),
        F.lit("False").alias("timed_out"))
    assert manifest_anomalies(manifest).count() == 0


def test_seconds_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([(1, "2024-01-01T00:00:00Z"), (2, "soon")], "attempt_seq long, timestamp_utc string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [tuple(r) for r in epoch_seconds(rows).orderBy("attempt_seq").collect()] == [(1, 1704067200.0), (2, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_fold_like_full_unicode_case_folding(spark):
    texts = [f"a{chr(c)}B" for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000 and
             (chr(c).casefold() != chr(c) or c % 997 == 0)] + ["", "ASCII Name", "Straße İstanbul ΣΑΣ"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", casefold(F.col("t"))).collect()
    assert [r for r in got if r[1] != r[0].casefold()] == []
