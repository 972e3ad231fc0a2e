"""Connected components of all graphs of a table, by the alternating star method.

Every edge points from a larger vertex to a smaller one. Two steps take turns:
each vertex hands its smallest neighbour to its larger neighbours, then to its
smaller ones and itself. Long paths shrink quickly, and in the end every vertex
points to the smallest one of its component. Both steps are a grouped minimum,
which is combined before the shuffle, and a join with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import written


def _hand_to_larger(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each vertex with the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select("graph_id", F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("graph_id", "u").agg(F.least(F.min("v"), "u").alias("to"))
    return both.where("v > u").join(smallest, ["graph_id", "u"]).select("graph_id", F.col("v").alias("u"), F.col("to").alias("v")).distinct()


def _hand_to_smaller(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours with the smallest of them."""
    smallest = edges.groupBy("graph_id", "u").agg(F.min("v").alias("to"))
    moved = edges.join(smallest, ["graph_id", "u"]).where("v > to").select("graph_id", F.col("v").alias("u"), F.col("to").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("to", "v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(graph_id, vertex, component, size) for every vertex of the edges (graph_id, u, v).

    ``component`` is the smallest vertex of the component and ``size`` its number
    of vertices. Loops (u = v) and edges with a null end are ignored; direction
    and repeats don't matter.
    """
    ends = edges.where("u != v").select("graph_id", F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    stars = written(ends.distinct(), "component-edges")
    while True:
        stars = written(_hand_to_smaller(_hand_to_larger(stars)), "component-edges")
        inner = stars.select("graph_id", F.col("u").alias("v"))
        several = stars.groupBy("graph_id", "u").count().where("count > 1")
        if several.isEmpty() and stars.join(inner, ["graph_id", "v"], "left_semi").isEmpty():
            break
    members = stars.select("graph_id", F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = stars.select("graph_id", F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    sizes = members.groupBy("graph_id", "component").agg((F.count("*") + 1).alias("size"))
    return members.unionByName(roots).join(sizes, ["graph_id", "component"]).select("graph_id", "vertex", "component", "size")
