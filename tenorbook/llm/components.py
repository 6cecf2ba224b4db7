"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from tenorbook.llm.corpus import skew_safe_join, store


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return store(
        edges.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either points to exactly one root or is a root itself, but not both."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "node"))
    role_counts = endpoints.groupBy("node").agg(
        (count_if(col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` in the (`left`, `right`) pairs to its `root`, the minimum node in its component.

    Large-star and small-star steps alternate until the graph is a star forest (Kiveris et al., "Connected components in
    MapReduce and beyond", 2014). The edge count never grows, and salted joins handle skew from high-degree nodes.
    """
    edges = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")).distinct(), "edges")
    while not _is_star_forest(edges):
        with_root_min = skew_safe_join(
            edges, _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root"
        )
        edges = with_root_min.select("node", coalesce("least", "root").alias("root"))
        is_min = col("root") == col("least")
        with_node_min = skew_safe_join(edges, _find_min_neighbours(edges), "node")
        edges = with_node_min.select(
            when(is_min, col("node")).otherwise(col("root")), "least"
        ).toDF("node", "root")
        edges = store(edges.distinct(), "edges")
    return edges
