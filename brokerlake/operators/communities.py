"""Partition a weighted graph into connected communities with high modularity.

Each node is first grouped with its highest-weight neighbour. Adjacent communities are then merged while
modularity increases. Finally, any connected component whose split lowers modularity is merged into one
community. The result therefore scores at least as well as the initial grouping and the connected
components. All modularity gains are compared as integers, so the output is deterministic.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, struct, when

from brokerlake.operators.components import connected_components, find_roots
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.joins import join_dimension
from brokerlake.operators.lineage import advance, materialize
from brokerlake.operators.pagerank import to_bidirectional_arcs
from brokerlake.session import session_settings

# Each iteration joins several tables with one row per node. Broadcasting would collect each of them on the driver.
_NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``, labelled by one of its member nodes."""
    arcs = materialize(to_bidirectional_arcs(edges))
    total_weight = arcs.agg(F.sum("weight")).first()[0] or 0
    members = _node_strengths(arcs).withColumn("community", col("node"))

    with session_settings(edges.sparkSession, _NO_BROADCASTS):
        moves = _group_by_heaviest_arc(arcs)
        while not moves.isEmpty():
            members = advance(
                members, partial(_relabel, column="community", moves=moves)
            )
            arcs = advance(arcs, partial(_coarsen_graph, moves=moves))
            moves = _merge_groups(arcs, total_weight)
        return _relabel(
            members,
            "community",
            _merge_low_modularity_splits(arcs, total_weight).hint("merge"),
        )


def _to_decimal(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("decimal(18,0)")


def _node_strengths(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node").agg(F.sum("weight").alias("strength"))


def _relabel(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """Replace the labels in a column using ``moves``, a mapping from old to new labels."""
    joined = rows.join(moves.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(*rows.columns)


def _coarsen_graph(arcs: DataFrame, moves: DataFrame) -> DataFrame:
    """Contract each merged community into one node. Its internal weight becomes a self-loop."""
    relabelled = _relabel(_relabel(arcs, "node", moves), "neighbour", moves)
    by_endpoints = relabelled.groupBy(struct("node", "neighbour").alias("ends"))
    return by_endpoints.agg(F.sum("weight").alias("weight")).select("ends.*", "weight")


def _with_neighbour_choice(choices: DataFrame) -> DataFrame:
    """Add a ``reply`` struct holding the choice made by each node's chosen neighbour."""
    neighbour_choices = choices.select(
        col("node").alias("neighbour"), struct("*").alias("reply")
    )
    return join_dimension(choices, neighbour_choices, "neighbour")


def _group_by_heaviest_arc(arcs: DataFrame) -> DataFrame:
    """Group nodes by following their highest-weight arcs. Each path ends in a mutually selected pair."""
    choices = _with_neighbour_choice(
        first_per_key(arcs, ["node"], [desc("weight"), "neighbour"])
    )
    is_mutual = col("reply.neighbour") == col("node")
    parent = when(is_mutual, least("node", "neighbour")).otherwise(col("neighbour"))
    return find_roots(choices.select("node", parent.alias("parent")))


def _merge_groups(arcs: DataFrame, total_weight: int) -> DataFrame:
    """Return moves that merge communities into their highest-gain neighbour, if it is larger and not moving.

    Several communities may merge into one target at once. The target's own best match is always accepted.
    Any other is accepted only if its modularity gain would still be positive after all the rest had merged.
    """
    strengths = _node_strengths(arcs)
    with_strengths = join_dimension(
        join_dimension(arcs.filter("node != neighbour"), strengths, "node"),
        strengths.toDF("neighbour", "host_strength"),
        "neighbour",
    )

    def compute_gain(target_strength: Column) -> Column:
        return _to_decimal("weight") * total_weight - _to_decimal(
            "strength"
        ) * _to_decimal(target_strength)

    pairwise_gain = compute_gain(col("host_strength"))
    is_smaller = struct("strength", "node") < struct("host_strength", "neighbour")
    best_arcs = first_per_key(
        with_strengths.filter(pairwise_gain > 0),
        ["node"],
        [pairwise_gain.desc(), "neighbour"],
    )
    choices = _with_neighbour_choice(
        materialize(best_arcs.withColumn("leaves", is_smaller))
    )
    candidates = choices.filter(col("leaves") & ~col("reply.leaves"))

    incoming_strengths = candidates.groupBy("neighbour").agg(
        F.sum("strength").alias("crowd")
    )
    worst_case_gain = compute_gain(
        col("host_strength") + col("crowd") - col("strength")
    )
    is_accepted = (col("reply.neighbour") == col("node")) | (worst_case_gain > 0)
    accepted = join_dimension(candidates, incoming_strengths, "neighbour").filter(
        is_accepted
    )
    return materialize(accepted.select("node", "neighbour"))


def _merge_low_modularity_splits(arcs: DataFrame, total_weight: int) -> DataFrame:
    """Return moves that merge all communities of a component wherever that increases modularity."""
    cross_edges = (
        arcs.filter("node < neighbour").select("node", "neighbour").toDF("a", "b")
    )
    external_weight = when(col("node") != col("neighbour"), col("weight"))
    communities = (
        arcs.groupBy("node")
        .agg(F.sum("weight").alias("strength"), F.sum(external_weight).alias("outward"))
        .join(connected_components(cross_edges), "node")
    )
    strength_sum = _to_decimal(F.sum("strength"))
    strength = _to_decimal("strength")
    gain = _to_decimal(F.sum("outward")) * total_weight - (
        strength_sum * strength_sum - F.sum(strength * strength)
    )
    to_merge = (
        communities.groupBy("component").agg(gain.alias("gain")).filter("gain > 0")
    )
    return materialize(
        join_dimension(communities, to_merge, "component", "inner").select(
            "node", "component"
        )
    )
