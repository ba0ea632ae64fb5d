"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couchvote.operators.skew import skew_aware_join
from couchvote.runtime import materialize


def _build_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high_id"), F.least(src, dst).alias("low_id")
    return materialize(pairs.filter(src != dst).select(*endpoints).distinct())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with degree > 1 and a smaller neighbour, along with their minimum neighbour."""
    endpoints = edges.select(
        F.explode(F.array("high_id", "low_id")).alias("node"), "low_id"
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("low_id").alias("lowest"), F.count("*").alias("degree")
    )
    return materialize(nodes.filter("degree > 1 AND lowest < node").drop("degree"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component``, where ``component`` is the smallest id reachable from the node.

    ``pairs`` is an edge list with two id columns. The smallest node of each component is omitted
    from the output. Each iteration reconnects a node's neighbours to its minimum neighbour, until
    every component is a star. Adjacency lists are never collected, so nodes may have any degree.
    The number of iterations is logarithmic in the length of the longest path.
    """
    edges = _build_edges(pairs.toDF("one", "other"), F.col("one"), F.col("other"))
    while not (unconverged := _find_unconverged_nodes(edges)).isEmpty():
        joined = skew_aware_join(
            edges, unconverged.toDF("high_id", "below_high"), "high_id", "left"
        )
        joined = skew_aware_join(
            joined,
            unconverged.toDF("low_id", "below_low"),
            "low_id",
            "left",
            like=edges,
        )
        has_smaller_neighbour = F.col("below_high") < F.col("low_id")
        edges = _build_edges(
            joined,
            F.when(has_smaller_neighbour, F.col("below_high")).otherwise(
                F.col("high_id")
            ),
            F.coalesce("below_low", "low_id"),
        )
    return edges.toDF("node", "component")
