"""Graph inputs: adjacency lists and weighted edge lists as vertex and edge frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """``src, dst`` for each distinct neighbour of each adjacency row.

    Vertex ids are unique per row, so de-duplicating inside each list is
    enough and needs no shuffle.  Self-loops are kept; null and empty lists
    give no edges.
    """
    return adjacency.select(
        F.col("vertex_id").alias("src"), F.explode(F.array_distinct("neighbors")).alias("dst")
    )


def adjacency_vertex_ids(adjacency: DataFrame) -> DataFrame:
    """``id`` of every vertex: row heads and every listed neighbour."""
    heads = adjacency.select(F.col("vertex_id").alias("id"))
    listed = adjacency.select(F.explode("neighbors").alias("id"))
    return heads.unionByName(listed).distinct()


def adjacency_vertices(adjacency: DataFrame) -> DataFrame:
    """``vertex_id, has_row, out_degree, in_degree`` for every vertex.

    In-degrees are counted from the distinct edges with a partial aggregate,
    so a hub named in many lists is pre-counted in every task.
    """
    rows = adjacency.select(
        "vertex_id",
        F.lit(True).alias("has_row"),
        F.when(F.col("neighbors").isNull(), F.lit(0))
        .otherwise(F.size(F.array_distinct("neighbors")))
        .cast("long")
        .alias("out_degree"),
    )
    indeg = adjacency_edges(adjacency).groupBy(F.col("dst").alias("vertex_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    joined = rows.join(indeg, "vertex_id", "full_outer")
    return joined.select(
        "vertex_id",
        F.coalesce("has_row", F.lit(False)).alias("has_row"),
        F.coalesce("out_degree", F.lit(0).cast("long")).alias("out_degree"),
        F.coalesce("in_degree", F.lit(0).cast("long")).alias("in_degree"),
    )


def adjacency_links(adjacency: DataFrame) -> DataFrame:
    """``a, b`` with ``a < b``: each two different vertices of which at least one lists the other, once."""
    pairs = adjacency_edges(adjacency).where("src != dst")
    return pairs.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def usable_weighted_edges(edges: DataFrame) -> DataFrame:
    """``src, dst, weight`` with the least usable weight per pair (not null, not NaN, not negative)."""
    ok = F.col("weight").isNotNull() & ~F.isnan("weight") & (F.col("weight") >= 0)
    return edges.where(ok).groupBy("src", "dst").agg(F.min("weight").alias("weight"))


def rejected_weighted_edges(edges: DataFrame) -> DataFrame:
    """Edges quarantined for a null, NaN or negative weight, with the reason."""
    reason = (
        F.when(F.col("weight").isNull(), F.lit("null_weight"))
        .when(F.isnan("weight"), F.lit("nan_weight"))
        .when(F.col("weight") < 0, F.lit("negative_weight"))
    )
    return edges.select("src", "dst", "weight", reason.alias("reason")).where(F.col("reason").isNotNull())


def edge_vertex_ids(edges: DataFrame) -> DataFrame:
    """``id`` of every vertex named by an edge list."""
    return edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
