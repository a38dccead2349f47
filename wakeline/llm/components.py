"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges always point from the larger `node` to the smaller `parent`. Both steps preserve connectivity
and never increase the edge count. Together they reduce each component to a star in a
polylogarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from wakeline.operators.hot_keys import with_totals
from wakeline.sources.scratch import WorkingTable


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (("node", "parent"), ("parent", "node"))
    pairs = [
        struct(col(src).alias("centre"), col(dst).alias("other"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*pairs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_totals(
        _symmetrize_edges(edges), "centre", "other", least=(F.min, "other")
    )
    return neighbours.where("other > centre").select(
        col("other").alias("node"), least("centre", "least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_totals(edges, "node", "parent", least=(F.min, "parent"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return smaller_neighbours.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a parent has degree 1."""
    degrees = _symmetrize_edges(edges).groupBy("centre")
    degrees = degrees.agg(count("*").alias("degree"), F.min("other").alias("least"))
    return degrees.where("least < centre AND degree > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's minimum node.

    `input_edges` has two integer columns. Direction, self-loops, duplicates and nulls are ignored.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    table = WorkingTable("stars")
    edges = table.save(edges.where("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = table.save(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
