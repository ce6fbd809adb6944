"""Connected components of an undirected graph held as DataFrames.

The graph is contracted round by round. Every node moves to the neighbour (or itself)
that comes first in the round's order, and links between the places they moved to form the
next, smaller graph. The first round takes the nodes' own order, which settles groups that
are linked to their smallest node at once; later rounds draw a new order each. The last place in the order always empties, and on
average a fixed share of the places does, so a chain of a million nodes needs a few dozen
rounds in whatever order it is numbered, and all rounds together cost little more than
the first. The moves are then followed back from the smallest graph to the whole one.

Moves and links are stored as tables below the shared checkpoint folder, so a lost executor
repeats one round at most and a late round takes no longer to plan than an early one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored


def connected_components(nodes: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``, both among the nodes.
    Without ``nodes``, only those that have a link to another node are labelled.
    Node values must be orderable (a struct orders field by field). Returns ``node, label``.
    """
    links = stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        place = lambda node: F.struct((F.xxhash64(F.lit(len(moves)), node) if moves else F.lit(0)).alias("draw"), F.col(node).alias("node"))
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy("src").agg(F.min(place("dst")).alias("to"))
        moved = stored(first.select(F.col("src").alias("node"), F.least(place("src"), "to")["node"].alias("root")), "moves")
        moves.append(moved)
        ends = [moved.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("src", "dst")]
        links = stored(
            links.join(ends[0], "src").join(ends[1], "dst")
            .select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct(),
            "links",
        )
    if not moves:
        alone = edges.select(F.col("src").alias("node")).limit(0) if nodes is None else nodes.select("node").distinct()
        return alone.withColumn("label", F.col("node"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    roots = stored(roots, "roots")
    labels = roots.groupBy("root").agg(F.min("node").alias("label"))
    labelled = roots.join(labels, "root").select("node", "label")
    if nodes is None:
        return labelled
    return nodes.select("node").distinct().join(labelled, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
