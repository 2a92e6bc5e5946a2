"""Connected components of a bipartite node-label graph, by min-label propagation.

Nodes are linked through shared labels (for companies: partners of the same
name). Each round takes, per label, the smallest component id among its nodes
and gives it back to every node of the label. A node that hears of a smaller
id passes it on to the node its old id belongs to, which joins both components
at once, and a pointer-jumping step follows; so long chains take few rounds. Every
round is written to the checkpoint folder, so the lineage stays short and a lost
executor costs one round; the round before is then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verba.operators.materialize import discard, materialize


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Component id (the smallest node id) of every node.

    ``nodes``: column ``node``. ``edges``: columns ``node, label``; nodes
    sharing a label are linked. Returns ``node, component``.
    """
    edges = materialize(edges.select("node", "label").distinct(), "components-edges")
    comp = nodes.select("node").distinct().select("node", F.col("node").alias("component"))
    comp = materialize(comp, "components")
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        per_label = (
            edges.join(comp, "node")
            .groupBy("label")
            .agg(F.min("component").alias("label_min"))
        )
        offered = (
            edges.join(per_label, "label")
            .groupBy("node")
            .agg(F.min("label_min").alias("offer"))
        )
        least = F.least("component", F.coalesce("offer", "component")).alias("component")
        heard = F.array(F.struct("node", least), F.struct(F.col("component").alias("node"), least))
        step = (
            comp.join(offered, "node", "left")
            .select(F.inline(heard))
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        # Pointer jumping: adopt the component id of the current component id.
        parent = step.select(F.col("node").alias("_p"), F.col("component").alias("_pc"))
        jumped = step.join(parent, step["component"] == parent["_p"], "left").select(
            "node", F.least("component", F.coalesce("_pc", "component")).alias("component")
        )
        jumped = materialize(jumped, "components")
        changed = (
            jumped.alias("n").join(comp.alias("o"), "node")
            .where(F.col("n.component") != F.col("o.component"))
            .limit(1)
            .count()
        )
        discard(comp)
        comp = jumped
        if changed == 0:
            discard(edges)
            return comp
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
