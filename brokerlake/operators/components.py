"""Connected components, computed in a number of iterations logarithmic in the longest path.

Neighbours are only aggregated and joined, never collected into a list, so node degree is unbounded.
Each iteration is materialized to the shared directory, replacing the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from brokerlake.operators.joins import join_dimension
from brokerlake.operators.lineage import advance, materialize

_HOPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by the edges ``a``-``b`` with the smallest node in its ``component``.

    Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Links point from a node to a smaller parent, and are rewired until each
    component is a single star. Self-loops are ignored.
    """
    links = materialize(
        edges.filter("a != b").select(
            greatest("a", "b").alias("node"), least("a", "b").alias("parent")
        )
    )
    while not _is_star_forest(links):
        links = advance(links, lambda df: _small_star(_large_star(df)))
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return links.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link to its parent's smallest parent, if there is one."""
    grandparents = (
        links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = join_dimension(links, grandparents, "parent")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's smallest parent, and link its other parents to that one instead."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    rewired = join_dimension(links, min_parents, "node", "inner").select(
        child, "smallest"
    )
    return rewired.toDF("node", "parent").distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one link."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter("is_child = 1 AND links > 1").isEmpty()


def find_roots(forest: DataFrame) -> DataFrame:
    """Follow each ``node``'s ``parent`` up to its ``root``, which is its own parent.

    Uses pointer jumping, so the distance covered grows geometrically with each iteration.
    """
    pointers = materialize(forest.select("node", "parent"))
    while True:
        pointers = advance(pointers, _follow_pointers)
        if pointers.filter("parent != previous").isEmpty():
            return pointers.select("node", col("parent").alias("root"))


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    parent_lookup = pointers.select(col("node").alias("previous"), "parent")
    for _ in range(_HOPS_PER_PASS):
        current = pointers.select("node", col("parent").alias("previous"))
        pointers = current.join(parent_lookup, "previous", "left")
    return pointers
