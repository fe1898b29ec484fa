"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolag.llm.scratch import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given (``left``, ``right``) edges, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no output row. The number of iterations is logarithmic in the size of the largest component.
    Each iteration uses only min aggregations and joins, so there is no limit on node degree.
    """
    edges = pairs.filter(F.col("left") != F.col("right"))
    edges = edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)), "component-edges")
        if _is_star_forest(edges):
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        child_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
