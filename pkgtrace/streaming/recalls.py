"""Watch arriving advisories for packages that were released as benign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS, with_key
from pkgtrace.operators.advisories import advisory_keys
from pkgtrace.session import stored
from pkgtrace.streaming.tables import read_changelog, run_to_end, start_update_query


def released_as_benign(released: DataFrame) -> DataFrame:
    """Keys with benign rows in a release, their number, and whether the key is there as malicious too."""
    keyed = with_key(released, "ecosystem", "name", "version").filter("k_version != ''")
    return keyed.groupBy(*KEY_COLUMNS).agg(
        F.count_if(F.col("label") == 0).alias("benign_rows"),
        F.coalesce(F.max(F.col("label") == 1), F.lit(False)).alias("also_malicious")).filter("benign_rows > 0")


def stream_benign_recalls(spark: SparkSession, advisories: DataFrame, released: DataFrame, out_dir: str,
                          checkpoint: str) -> DataFrame:
    """Drain ``advisories`` (a stream) and return the benign keys that any advisory names.

    State is kept for these keys only: the distinct ids of their advisories.
    """
    benign = stored(released_as_benign(released), "released-as-benign")
    named = advisory_keys(advisories, distinct=False).join(benign, list(KEY_COLUMNS))
    recalls = named.groupBy(*KEY_COLUMNS).agg(
        F.max("benign_rows").alias("benign_rows"), F.max("also_malicious").alias("also_malicious"),
        F.sort_array(F.collect_set("advisory_id")).alias("advisory_ids"))
    run_to_end(start_update_query(recalls, f"{out_dir}/recalls", checkpoint))
    return read_changelog(spark, f"{out_dir}/recalls", KEY_COLUMNS, recalls.schema).select(
        *KEY_COLUMNS, "benign_rows", "also_malicious", "advisory_ids")
