"""Graph algorithms built on iterative joins and aggregations. Intermediate results are checkpointed to shared storage."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, try_divide, when

from riskloom.operators.lookup import lookup, shuffled
from riskloom.session import checkpoint_to_parquet

log = logging.getLogger(__name__)

_STEPS_PER_CHECK = 6


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank for distinct ``nodes(node)`` connected by ``edges(source, target, weight)``.

    Returns ``node``, ``page_rank`` (normalized to sum to 1) and ``relative_rank`` (the rank divided by the
    maximum rank). Both are within the relative ``tolerance`` of the fixed point at every node.

    A dangling node distributes its rank uniformly, as teleportation does, so ranks are proportional to
    the series 1 + M1 + MM1 + ..., where M is the damped transition matrix. Its terms soon decay
    geometrically, and the tail of the series is then added in closed form. The last term's deviation
    from the decay ratio bounds every node's relative error.

    Links and ranks use a shuffle join, since a broadcast would send the graph through the driver on every iteration.
    """
    edge_weights = edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )
    out_weights = edge_weights.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = lookup(
        edge_weights, shuffled(out_weights), ["source"], "inner"
    ).select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(0.0).alias("keeps"),
    )
    # Add a self-loop to each node so that the same join also propagates the node's own totals.
    links = checkpoint_to_parquet(
        transitions.union(nodes.select("node", "node", lit(0.0), lit(1.0))), "links"
    )

    term = col("term")
    previous_term = col("previous")
    self_loop_flag = col("keeps")
    series = links.where(self_loop_flag > 0).select(
        "node", lit(0.0).alias("summed"), lit(1.0).alias("term")
    )
    while True:
        for _ in range(_STEPS_PER_CHECK):
            series = (
                lookup(links, shuffled(series), ["node"], "inner")
                .groupBy(col("target").alias("node"))
                .agg(
                    F.sum(self_loop_flag * (col("summed") + term)).alias("summed"),
                    F.sum(self_loop_flag * term).alias("previous"),
                    F.sum(col("share") * term).alias("term"),
                )
            )
        series = checkpoint_to_parquet(series, "series")
        ratio = (
            series.agg(try_divide(F.sum(term), F.sum(previous_term))).first()[0] or 0.0
        )
        error = (
            series.agg(F.max(F.abs(term - ratio * previous_term))).first()[0] or 0.0
        ) / (1 - ratio)
        log.info("ranks are within %.2g of the fixed point", error)
        if error <= tolerance / (2 + tolerance):
            break

    ranks = series.select("node", (col("summed") + term / (1 - ratio)).alias("rank"))
    return ranks.select(
        "node",
        (col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("page_rank"),
        (col("rank") / ranks.agg(F.max("rank")).scalar()).alias("relative_rank"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of ``edges(source, target)`` with its ``component``, the smallest node connected to it.

    The smallest node of each component is omitted. This alternates the large-star and small-star steps
    of Kiveris et al. (2014), which flatten long chains in a logarithmic number of iterations and never
    increase the number of edges.
    """
    node = col("node")
    neighbor = col("other")
    min_neighbor = col("least")

    def with_min_neighbor(directed_edges: DataFrame) -> DataFrame:
        min_neighbors = directed_edges.groupBy("node").agg(
            least(node, F.min(neighbor)).alias("least")
        )
        return lookup(directed_edges, min_neighbors, ["node"], "inner")

    def symmetrize(links: DataFrame) -> DataFrame:
        return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")

    links = edges.select(
        col("source").alias("node"), col("target").alias("other")
    ).where(node != neighbor)
    while True:
        large_stars = (
            with_min_neighbor(symmetrize(links))
            .where(neighbor > node)
            .select(neighbor.alias("node"), min_neighbor.alias("other"))
            .distinct()
        )
        small_stars = (
            with_min_neighbor(large_stars)
            .select(
                when(neighbor == min_neighbor, node).otherwise(neighbor).alias("node"),
                min_neighbor.alias("other"),
            )
            .distinct()
        )
        links = checkpoint_to_parquet(small_stars, "links")
        # Converged once every component is a star: any node with a smaller neighbor has degree 1.
        degrees = (
            symmetrize(links)
            .groupBy("node")
            .agg(F.min(neighbor).alias("least"), count("*").alias("degree"))
        )
        if degrees.where((min_neighbor < node) & (col("degree") > 1)).isEmpty():
            return links.withColumnRenamed("other", "component")
