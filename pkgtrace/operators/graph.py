"""Connected components over edge tables, as iterated DataFrame joins.

Labels start as each node's own id and every round takes the smallest label
among a node's neighbours.  Two refinements keep it fast and safe at scale:

* edges point from each node to a shared *hub* (a digest, a package key, a
  host) rather than between all pairs of nodes, so a hub with a million
  members adds a million edges, never a trillion pairs;
* each round "jumps" labels (a node adopts its label's label), which roughly
  halves the number of rounds on long chains.

Lineage is cut every few rounds with ``checkpoint()`` into the shared
``spark.checkpoint.dir``, so a lost executor recomputes at most a few rounds
and plans stay small.  The driver only sees one count per round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 3


def _checkpoint(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        base = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for an undirected edge table ``(src, dst)``.

    ``component`` is the smallest node of the component (nodes must be
    comparable: numbers or strings).  ``nodes`` adds isolated nodes.
    """
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).filter(F.col("a") != F.col("b"))
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    e = _checkpoint(e)
    all_nodes = e.select(F.col("a").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(F.col("node")))
    labels = _checkpoint(all_nodes.distinct().withColumn("label", F.col("node")))
    for i in count(1):
        # Smallest label among each node's neighbours (and its own).
        neighbour = (e.join(labels.withColumnRenamed("node", "b"), "b")
                     .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("_n")))
        step = (labels.join(neighbour, "node", "left")
                .select("node", F.least(F.col("label"), F.coalesce(F.col("_n"), F.col("label"))).alias("label")))
        # Pointer jump: adopt the label of the node named by the label.
        jumped = (step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left")
                  .select(F.col("s.node").alias("node"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")))
        jumped = _checkpoint(jumped) if i % CHECKPOINT_EVERY == 0 else jumped.cache()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node") \
            .filter(F.col("label") != F.col("_old")).limit(1).count()
        old = labels
        labels = jumped
        if old.is_cached:
            old.unpersist()
        if changed == 0:
            break
    if labels.is_cached:
        held, labels = labels, _checkpoint(labels)
        held.unpersist()
    return labels.withColumnRenamed("label", "component")


def components_via_hubs(memberships: DataFrame) -> DataFrame:
    """Components of nodes linked through shared hubs.

    ``memberships`` is ``(node, hub)``; nodes sharing a hub are connected.
    Hubs become nodes of their own (tagged so they never collide with real
    nodes), which keeps the edge count equal to the membership count.
    Returns ``(node, component)`` for the real nodes, ``component`` being the
    smallest real node of the component.
    """
    tagged = memberships.select(
        F.concat(F.lit("n:"), F.col("node").cast("string")).alias("src"),
        F.concat(F.lit("h:"), F.col("hub").cast("string")).alias("dst"),
        F.col("node").alias("_node"))
    node_ids = tagged.select(F.col("src").alias("node"), "_node").distinct()
    comps = connected_components(tagged.select("src", "dst"), node_ids.select("node"))
    # Component labels are tagged strings; map back to the smallest real node.
    real = comps.join(node_ids, "node")
    smallest = real.groupBy("component").agg(F.min("_node").alias("_smallest"))
    return real.join(smallest, "component").select(F.col("_node").alias("node"), F.col("_smallest").alias("component"))
