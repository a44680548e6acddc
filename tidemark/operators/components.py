"""Connected components of an edge list of any size, by star contraction.

Two steps alternate until the edges no longer change. In the large-star step
every node links its larger neighbours to the smallest node it knows; in the
small-star step it links its smaller neighbours there. Both keep the
components intact and turn each one into a star around its smallest node.
Paths shrink to a fraction of their length per round, wherever the smallest
node sits, so long chains need a logarithmic number of rounds. Each round is
checkpointed to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.store import checkpoint_root

C = F.col


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(C("dst").alias("src"), C("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low"))
    linked = both.filter(C("dst") > C("src")).join(smallest, "src")
    return linked.select(C("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger to the smaller node."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    others = edges.join(smallest, "src").filter(C("dst") != C("low")).select(C("dst").alias("src"), C("low").alias("dst"))
    return others.unionByName(smallest.select("src", C("low").alias("dst"))).distinct()


def contract(edges: DataFrame) -> tuple[DataFrame, int]:
    """Stars of the undirected ``edges`` (``src``, ``dst``) and the number of rounds they took.

    Each star row links a node (``src``) to its component's smallest node
    (``dst``). Edges with a NULL end or from a node to itself are ignored, so
    nodes without any other edge have no row.
    """
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.filter(C("src") != C("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.xxhash64("dst", "src").cast("decimal(20,0)")))
    state, rounds = stars.agg(digest).first()[0], 0
    while state[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        rounds += 1
        before, state = state, stars.agg(digest).first()[0]
        if state == before:
            break
    return stars, rounds


def connected_labels(edges: DataFrame) -> DataFrame:
    """Every node of the undirected ``edges`` (``src``, ``dst``) with its component's smallest node as ``label``."""
    alone = edges.filter(C("src") == C("dst")).select(C("src").alias("node"))
    stars, _ = contract(edges)
    roots = stars.select(C("dst").alias("node")).distinct()
    isolated = alone.distinct().join(stars.select(C("src").alias("node")).unionByName(roots), "node", "left_anti")
    return stars.select(C("src").alias("node"), C("dst").alias("label")).unionByName(
        roots.unionByName(isolated).select("node", C("node").alias("label"))
    )
