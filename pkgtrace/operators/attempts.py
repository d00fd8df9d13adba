"""Run-manifest operators: local attempts, latest attempt per key, result
file numbering, anomaly checks and epoch seconds.

The manifest is append-only; ``attempt_seq`` is the file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, strip_text, with_key
from pkgtrace.functions.paths import result_prefix
from pkgtrace.operators.ordinal import group_ordinal, in_slices

LOCAL_SOURCE = "backstabbers"
REGISTRY_SOURCE = "registry"


def timed_out_flag(c) -> F.Column:
    """True only for 'true' in any case."""
    return F.coalesce(F.lower(c) == "true", F.lit(False))


def local_attempts(manifest: DataFrame) -> DataFrame:
    """Attempts run from a local archive: source exactly ``backstabbers`` and a
    non-blank archive path.  The return code plays no part."""
    return manifest.filter((F.col("source") == LOCAL_SOURCE) & (strip_text(F.col("local_archive")) != ""))


def latest_local_attempts(manifest: DataFrame, seq_col: str = "attempt_seq") -> DataFrame:
    """Per round and key, the local attempt with the greatest timestamp text
    (blank smallest), a tie going to the later attempt.

    Written as a grouped ``max`` of a struct rather than a window: the
    aggregate is combined map-side, so a key holding a large share of all
    attempts never lands whole in one task.
    """
    local = with_key(local_attempts(manifest), "ecosystem", "name", "version")
    best = F.max(F.struct(
        F.coalesce(F.col("timestamp_utc"), F.lit("")).alias("timestamp_utc"),
        F.col(seq_col).alias("attempt_seq"),
        F.col("timed_out").alias("timed_out_text"),
        F.col("local_archive").alias("local_archive"),
    )).alias("best")
    return (local.groupBy("round", *KEY_COLUMNS).agg(best)
            .select("round", *KEY_COLUMNS, "best.attempt_seq", "best.timestamp_utc",
                    timed_out_flag(F.col("best.timed_out_text")).alias("timed_out"),
                    strip_text(F.col("best.local_archive")).alias("local_archive")))


def attempt_prefix(df: DataFrame) -> F.Column:
    return result_prefix(F.col("ecosystem"), F.col("name"), F.col("version"))


def number_attempts(manifest: DataFrame, seq_col: str = "attempt_seq") -> DataFrame:
    """Result-file names that never overwrite: within each (round, prefix),
    attempts in order get ``prefix``, ``prefix.2``, ``prefix.3`` ...

    Counting is per exact prefix, so ``1.0`` and ``1.0.1`` never interfere.
    The ordinal is computed by ``group_ordinal``, which keeps a package with
    many attempts from landing in a single task.
    """
    df = manifest.select(F.col(seq_col).alias("attempt_seq"), "round", attempt_prefix(manifest).alias("prefix"))
    numbered = group_ordinal(df, ["round", "prefix"], ["attempt_seq"])
    return numbered.select(
        "attempt_seq", "prefix",
        F.when(F.col("ordinal") == 1, F.col("prefix"))
        .otherwise(F.concat(F.col("prefix"), F.lit("."), F.col("ordinal").cast("string"))).alias("result_name"),
    )


ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


def manifest_anomalies(manifest: DataFrame, seq_col: str = "attempt_seq") -> DataFrame:
    """Rows later jobs would misread, each with the sorted list of its issues.

    ``late`` needs the running maximum timestamp of earlier rows in the same
    round; it is a running aggregate computed per round with a window over
    ``attempt_seq``.  Rounds are few and large, so the window is range-split:
    each task takes a slice of the round in seq order, and the maximum of all
    earlier slices comes from a small per-slice table.
    """
    ts = F.col("timestamp_utc")
    nonblank_ts = F.when(ts != "", ts)
    base = manifest.select(F.col(seq_col).alias("attempt_seq"), "round", "timestamp_utc", "source",
                           "local_archive", "returncode", "timed_out")
    ordered = in_slices(base, "round", "attempt_seq")
    w = Window.partitionBy("_slice", "round").orderBy("attempt_seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("prev_max_local", F.max(nonblank_ts).over(w))
    slices = ordered.groupBy("_slice", "round").agg(F.max(nonblank_ts).alias("slice_max"))
    w2 = Window.partitionBy("round").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.withColumn("before_max", F.max("slice_max").over(w2)).drop("slice_max")
    df = local.join(earlier, ["_slice", "round"]).withColumn(
        "prev_max", F.greatest(F.col("prev_max_local"), F.col("before_max")))

    archive = strip_text(F.col("local_archive"))
    flag = F.lower(F.col("timed_out"))
    rc = F.col("returncode")
    checks = [
        ("bad_returncode", (strip_text(rc) != "") & ~rc.rlike(r"^\s*[+-]?\d+\s*\z")),
        ("bad_timed_out", (F.col("timed_out") != "") & ~flag.isin("true", "false")),
        ("blank_timestamp", ts == ""),
        ("late", (ts != "") & F.col("prev_max").isNotNull() & (ts < F.col("prev_max"))),
        ("local_without_archive", (F.col("source") == LOCAL_SOURCE) & (archive == "")),
        ("odd_timestamp", (ts != "") & ~ts.rlike(ISO_PREFIX)),
        ("registry_with_archive", (F.col("source") == REGISTRY_SOURCE) & (archive != "")),
    ]
    issues = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]),
                      lambda x: x.isNotNull())
    return df.select("attempt_seq", issues.alias("issues")).filter(F.size("issues") > 0)


def epoch_seconds(manifest: DataFrame, zone: str = "UTC", seq_col: str = "attempt_seq") -> DataFrame:
    """Epoch seconds of each attempt's timestamp: the first 19 characters as
    ``yyyy-MM-dd HH:mm:ss`` (``T`` or space between), read in ``zone``; null
    when blank or unparsable."""
    head = F.regexp_replace(F.substring(F.col("timestamp_utc"), 1, 19), "T", " ")
    # The zone is part of the parsed text, so the session's own zone plays no part.
    parsed = F.try_to_timestamp(F.concat(head, F.lit(f" {zone}")), F.lit("yyyy-MM-dd HH:mm:ss VV"))
    return manifest.select(F.col(seq_col).alias("attempt_seq"),
                           F.unix_timestamp(parsed).cast("double").alias("epoch_seconds"))


def ingest_run_manifest(manifest: DataFrame, seq_col: str = "attempt_seq") -> DataFrame:
    """Typed manifest: required columns checked, ``timed_out`` a boolean,
    ``returncode`` an int (null when blank or not an integer)."""
    required = ("ecosystem", "name", "version", "source", "local_archive", "timed_out")
    missing = [c for c in required if c not in manifest.columns]
    if missing:
        raise ValueError(f"run manifest lacks required columns: {', '.join(missing)}")
    ts = F.col("timestamp_utc") if "timestamp_utc" in manifest.columns else F.lit("")
    rc = strip_text(F.col("returncode")) if "returncode" in manifest.columns else F.lit("")
    rnd = F.col("round") if "round" in manifest.columns else F.lit("")
    return manifest.select(
        F.col(seq_col).alias("seq"), rnd.alias("round"), F.coalesce(ts, F.lit("")).alias("timestamp_utc"),
        "ecosystem", "name", "version", "source", "local_archive",
        F.when(rc.rlike(r"^[+-]?\d+\z"), rc.try_cast("int")).alias("returncode"),
        timed_out_flag(F.col("timed_out")).alias("timed_out"),
    )
