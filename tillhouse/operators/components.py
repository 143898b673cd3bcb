"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter, and no
step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tillhouse.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    Root nodes do not get a row of their own.
    """
    src, dst = edge_list.columns
    edges = edge_list.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("high").agg(F.min("low").alias("smallest")), "smallest-neighbours"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    new_edges = edges.join(
        _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return materialize(
        new_edges.select("high", coalesce("smallest", "low").alias("low")).distinct(),
        "links",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    new_edges = edges.join(_min_neighbours(edges), "high").select(
        high.alias("high"), col("smallest").alias("low")
    )
    return materialize(new_edges.distinct(), "links")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = nodes.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("end") == "high").alias("points")
    )
    return degrees.where(col("points") & (col("edges") > 1)).isEmpty()
