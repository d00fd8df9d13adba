"""What a package does in the sandbox: the hosts it names and the commands it runs.

A behaviour is a host or a whole command (its list of words).  Packages with
nearly the same behaviours form families; versions of one package's trace can
be compared by what each shows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgtrace.functions.keys import KEY_COLUMNS
from pkgtrace.operators.admission import best_report_per_key, candidate_reports, graded_candidates
from pkgtrace.operators.attempts import latest_local_attempts
from pkgtrace.operators.events import named_hosts, phase_items
from pkgtrace.operators.graph import connected_components
from pkgtrace.operators.reports import feature_columns
from pkgtrace.session import cut_lineage

ROUNDING = 1e-9


def behaviours(traces: DataFrame, keep=KEY_COLUMNS) -> DataFrame:
    """``keep`` columns and ``behaviour``, a digest, for each distinct host and command of ``traces``.

    ``traces`` has the eight ``<phase>_<feature>`` lists.  Items that are not
    JSON objects count for nothing, nor do commands that are not a filled list
    of texts.
    """
    hosts = named_hosts(traces, keep).select(*keep, F.concat(F.lit("host "), "host").alias("shown"))
    items = phase_items(traces, "Commands", keep).select(*keep, F.try_parse_json("item").alias("item"))
    texts_only = F.schema_of_variant(F.try_variant_get("item", "$.Command", "variant")) == "ARRAY<STRING>"
    words = items.filter(texts_only).select(*keep, F.try_variant_get("item", "$.Command", "array<string>").alias("words"))
    commands = words.filter(~F.exists("words", F.isnull)).select(*keep, F.concat(F.lit("command "), F.to_json("words")).alias("shown"))
    return hosts.unionByName(commands).select(*keep, F.md5("shown").alias("behaviour")).distinct()


def unkept_behaviour(reports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per key with several admitted reports: what the kept one shows, and what only others show."""
    key = list(KEY_COLUMNS)
    admitted = latest_local_attempts(manifest).select("round", *key)
    candidates = graded_candidates(reports).select("round", *key, F.col("report_id").alias("candidate")).join(
        admitted, ["round", *key], "left_semi")
    several = candidates.groupBy(*key).agg(F.count(F.lit(1)).alias("candidates")).filter("candidates > 1")
    several = several.join(best_report_per_key(reports, manifest).select(*key, "report_id"), key)
    traces = candidate_reports(reports)
    traces = traces.select(F.col("report_id").alias("candidate"), *[c.alias(n) for n, c in feature_columns(traces).items()])
    shown = (behaviours(traces, ["candidate"]).join(candidates, "candidate").join(several, key)
             .groupBy(*key, "behaviour").agg(F.max(F.col("candidate") == F.col("report_id")).alias("is_kept"))
             .groupBy(*key).agg(F.count_if("is_kept").alias("kept"), F.count_if(~F.col("is_kept")).alias("lost")))
    return several.join(shown, key, "left").select(
        *key, "report_id", "candidates", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("kept", "lost")])


def behaviour_sets(shown: DataFrame) -> DataFrame:
    """``(key, set_id, items)``: the behaviours of each key, rarest first; equal sets have equal ids."""
    uses = shown.groupBy("behaviour").agg(F.count(F.lit(1)).alias("uses"))
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "behaviour")))["behaviour"]
    sets = shown.join(uses, "behaviour").groupBy("key").agg(rarest_first.alias("items"))
    return sets.withColumn("set_id", F.md5(F.array_join("items", "")))


def _without_one(sets: DataFrame) -> DataFrame:
    """``(set_id, rest)`` for each set and each way to leave out one of its items."""
    def mixed(seed: int) -> Column:
        whole = F.aggregate("items", F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(F.xxhash64(x, F.lit(seed))))
        return whole.alias(f"all_{seed}")

    whole = sets.select("set_id", "items", mixed(1), mixed(2)).select("set_id", F.explode("items").alias("x"), "all_1", "all_2")
    return whole.select("set_id", F.struct(*[
        F.col(f"all_{seed}").bitwiseXOR(F.xxhash64("x", F.lit(seed))).alias(f"rest_{seed}") for seed in (1, 2)]).alias("rest"))


def linked_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """``(set_id, group)`` for distinct sets: chains of sets that share ``similarity`` of their joint items.

    Large sets that differ in one item each are linked through what is left
    without it, so a campaign whose packages each use a host of their own costs
    no pairs.  Other links come from a join on the rarest items: two similar
    sets share at least one of those.  Sets that are grouped already are not
    compared again.
    """
    # Sets of n items that agree in all but one share n - 1 of n + 1.
    large = sets.filter(F.size("items") - 1 >= similarity * (F.size("items") + 1))
    rests = _without_one(large)
    first = rests.groupBy("rest").agg(F.min("set_id").alias("dst"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    near = rests.join(first, "rest").select(F.col("set_id").alias("src"), "dst").distinct()
    grouped = connected_components(near, sets.select(F.col("set_id").alias("node")))
    grouped = cut_lineage(sets.join(grouped, F.col("set_id") == F.col("node")).select(
        "set_id", "items", F.col("component").alias("part")))

    size = F.size("items")
    prefix = size - F.ceil(similarity * size - ROUNDING).cast("int") + 1
    rare = grouped.select("part", "items", F.explode(F.slice("items", F.lit(1), prefix)).alias("rare"))
    a, b = rare.alias("a"), rare.alias("b")
    size_a, size_b = F.size("a.items"), F.size("b.items")
    both = F.size(F.array_intersect("a.items", "b.items"))
    pairs = a.join(b, (F.col("a.rare") == F.col("b.rare")) & (F.col("a.part") < F.col("b.part"))
                   & (F.least(size_a, size_b) >= similarity * F.greatest(size_a, size_b) - ROUNDING)
                   & (both >= similarity * (size_a + size_b - both) - ROUNDING))
    links = pairs.select(F.col("a.part").alias("src"), F.col("b.part").alias("dst")).distinct()
    groups = connected_components(links, grouped.select(F.col("part").alias("node")))
    return grouped.join(groups, F.col("part") == F.col("node")).select("set_id", F.col("component").alias("group"))


def trace_families(dataset: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keys that behave alike, over chains of keys that share ``similarity`` of their joint behaviours.

    ``dataset`` has the key columns, ``Label`` and the event lists.  Keys
    without any behaviour give no row.  ``family`` names the smallest key.
    """
    key = F.struct(*KEY_COLUMNS, F.col("Label").alias("label")).alias("key")
    sets = cut_lineage(behaviour_sets(behaviours(dataset, [*KEY_COLUMNS, "Label"]).select(key, "behaviour")))
    groups = linked_sets(sets.groupBy("set_id").agg(F.first("items").alias("items")), similarity)
    members = sets.join(groups, "set_id").select("group", "key.*")
    families = members.groupBy("group").agg(
        F.min(F.concat_ws("|", *KEY_COLUMNS)).alias("family"), F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("label") == 1).alias("malicious"))
    return members.join(families, "group").select(*KEY_COLUMNS, "label", "family", "keys", "malicious")
