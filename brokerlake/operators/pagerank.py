"""Weighted PageRank on an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from brokerlake.operators.joins import join_dimension
from brokerlake.operators.lineage import materialize

_CHECKPOINT_INTERVAL = 5


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge ``a``-``b`` into two directed arcs with ``node``, ``neighbour`` and ``weight``."""
    arcs = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(inline(array(*arcs)), "weight")


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s ``degree``, ``strength`` (total edge weight) and ``rank``. Ranks sum to 1.

    Each iteration is one join and one sum with partial aggregation. Ranks are scaled by the number
    of nodes while iterating and normalized at the end.
    """
    arcs = materialize(to_bidirectional_arcs(edges))
    nodes = materialize(
        arcs.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    transition_probability = (col("weight") / col("strength")).alias("share")
    transitions = materialize(
        arcs.join(nodes, "node").select("node", "neighbour", transition_probability)
    )

    ranks = nodes.select("node", lit(1.0).alias("rank"))
    updated_rank = 1 - damping + damping * F.sum(col("rank") * col("share"))
    for iteration in range(1, iterations + 1):
        contributions = join_dimension(transitions, ranks, "node", "inner")
        ranks = (
            contributions.groupBy("neighbour").agg(updated_rank).toDF("node", "rank")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    return nodes.join(ranks, "node").withColumn("rank", col("rank") / nodes.count())
