"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.frames import Store, settle
from tillsight.llm.hot_keys import skew_join


def connected_components(edges: DataFrame, store: Store = settle) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration is materialised to the shared directory.
    No step collects a node's neighbours, since only their minimum is needed.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = store(directed_edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("downward", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("downward").alias("downward"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("downward") == 1) & (F.col("n") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = skew_join(edges, min_neighbours, ["root"], "node", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(node, "least")
        .toDF("node", "root")
        .distinct()
    )
