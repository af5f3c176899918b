"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.tables import written_once


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; component = smallest reachable id.

    ``edges`` has columns ``src`` and ``dst``.  Each round gives every node
    the smallest label among itself and its neighbours, then replaces each
    label by its own label's label (pointer jumping), which shortens chains
    quickly.  Rounds go on until no label changes.  Every step is written to
    the shared work folder, so the lineage stays short and a lost executor
    costs one step.  Written tables are also joined without regard to how they
    were dealt before: Spark can then split a node with very many neighbours
    over several tasks.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = written_once(both.where(F.col("src") != F.col("dst")).distinct(), "component-edges")
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least("src", F.min("dst")).alias("component"))
    labels = written_once(labels, "component-labels")
    while True:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("component").alias("offer")
        )
        stepped = labels.join(offered, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("component")
        )
        stepped = written_once(stepped, "component-steps")
        targets = stepped.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = stepped.join(targets, "component").select("node", "before", F.col("next").alias("component"))
        jumped = written_once(jumped, "component-labels")
        if jumped.where(F.col("component") != F.col("before")).isEmpty():
            return jumped.select("node", "component")
        labels = jumped.select("node", "component")
