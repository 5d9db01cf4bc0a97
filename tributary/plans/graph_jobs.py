"""Graph jobs over an input folder holding ``adjacency`` and ``weighted_edges``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import graph
from tributary.sources import graphs
from tributary.sources.tables import read_table
from tributary.sources.text_files import read_adjacency_text


def _adjacency(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "adjacency")


def adjacency_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct directed edges listed by the adjacency rows."""
    return graphs.adjacency_edges(_adjacency(spark, base))


def adjacency_vertices(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its own-row flag, out-degree and in-degree."""
    return graphs.adjacency_vertices(_adjacency(spark, base))


def degree_distribution(spark: SparkSession, base: str) -> DataFrame:
    """``out_degree, in_degree, n_vertices``: how many vertices have each degree pair."""
    verts = graphs.adjacency_vertices(_adjacency(spark, base))
    return verts.groupBy("out_degree", "in_degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def connected_components(spark: SparkSession, base: str) -> DataFrame:
    """Every adjacency vertex labelled with the smallest id of its component."""
    adj = _adjacency(spark, base)
    return graph.connected_components(graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj))


def component_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Number of vertices of every component."""
    return connected_components(spark, base).groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def edge_list_components(spark: SparkSession, base: str) -> DataFrame:
    """Components of the weighted edge list, every row an undirected link."""
    edges = read_table(spark, base, "weighted_edges").select("src", "dst")
    return graph.connected_components(graphs.edge_vertex_ids(edges), edges)


def shortest_paths(spark: SparkSession, base: str, source: int = 1, unreachable: int | None = graph.UNREACHABLE) -> DataFrame:
    """Hop distance of every vertex from ``source``; unreached vertices get ``unreachable``."""
    adj = _adjacency(spark, base)
    vertices = graphs.adjacency_vertex_ids(adj)
    reached = graph.hop_distances(vertices, graphs.adjacency_edges(adj), source)
    out = vertices.join(reached, vertices["id"] == reached["vertex_id"], "left").select(
        F.col("id").alias("vertex_id"), F.col("distance")
    )
    if unreachable is not None:
        out = out.withColumn("distance", F.coalesce("distance", F.lit(unreachable).cast("long")))
    return out


def reachability_summary(spark: SparkSession, base: str, source: int = 1) -> DataFrame:
    """How many vertices ``source`` reaches along out-edges, and the farthest hop count."""
    adj = _adjacency(spark, base)
    reached = graph.hop_distances(graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj), source)
    return reached.agg(
        F.lit(source).cast("long").alias("source"),
        F.count(F.lit(1)).alias("n_reached"),
        F.max("distance").alias("max_hops"),
    )


def weighted_shortest_paths(spark: SparkSession, base: str, source: int = 1) -> DataFrame:
    """Least total usable weight from ``source`` to every vertex (null when unreachable)."""
    raw = read_table(spark, base, "weighted_edges")
    vertices = graphs.edge_vertex_ids(raw).unionByName(spark.range(1).select(F.lit(source).cast("long").alias("id"))).distinct()
    reached = graph.weighted_distances(vertices, graphs.usable_weighted_edges(raw), source)
    return vertices.join(reached, vertices["id"] == reached["vertex_id"], "left").select(
        F.col("id").alias("vertex_id"), F.col("distance")
    )


def edge_list_reachability(spark: SparkSession, base: str, sources: Sequence[int] = range(10)) -> DataFrame:
    """For each of ``sources``: how many vertices it reaches over usable weighted edges, the most hops and the largest distance."""
    usable = graphs.usable_weighted_edges(read_table(spark, base, "weighted_edges"))
    return graph.distances_from_sources(usable, sources).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_reached"), F.max("hops").alias("max_hops"), F.max("distance").alias("max_distance")
    )


def page_rank(spark: SparkSession, base: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every vertex of the adjacency graph."""
    adj = _adjacency(spark, base)
    return graph.page_rank(graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj), damping)


def triangle_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many triangles each vertex of the adjacency graph is part of, and how closely its neighbours are linked."""
    adj = _adjacency(spark, base)
    return graph.triangle_counts(graphs.adjacency_vertex_ids(adj), graphs.adjacency_links(adj))


def strongly_connected_components(spark: SparkSession, base: str) -> DataFrame:
    """The vertices of the adjacency graph that reach each other along directed edges: its cyclic cores."""
    adj = _adjacency(spark, base)
    return graph.strongly_connected_components(graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj))


def spanning_forest(spark: SparkSession, base: str) -> DataFrame:
    """The cheapest usable links that keep every connected part of the weighted graph connected."""
    return graph.spanning_forest(graphs.usable_weighted_edges(read_table(spark, base, "weighted_edges")))


def write_vertex_values(values: DataFrame, output: str) -> None:
    """Write one ``id<TAB>value`` text line per vertex to folder ``output``."""
    cols = values.columns
    values.select(F.concat_ws("\t", F.col(cols[0]).cast("string"), F.col(cols[1]).cast("string")).alias("value")).write.text(output)


def connected_components_job(spark: SparkSession, base: str, output: str) -> None:
    """Label the adjacency graph's components and write ``id<TAB>component`` lines."""
    write_vertex_values(connected_components(spark, base), output)


def text_file_components_job(spark: SparkSession, path: str, output: str) -> None:
    """Label the components of a graph given as text lines ``id neighbour neighbour ...`` and write ``id<TAB>component`` lines."""
    adj = read_adjacency_text(spark, path)
    write_vertex_values(graph.connected_components(graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj)), output)


def weighted_shortest_paths_job(spark: SparkSession, base: str, output: str, quarantine_output: str, source: int = 1) -> None:
    """Write least total weights from ``source`` as a Parquet table, and the refused edges beside it."""
    graphs.rejected_weighted_edges(read_table(spark, base, "weighted_edges")).write.parquet(quarantine_output)
    weighted_shortest_paths(spark, base, source).write.parquet(output)


def spanning_forest_job(spark: SparkSession, base: str, output: str, quarantine_output: str) -> None:
    """Write the cheapest connecting links as a Parquet table, and the refused edges beside it."""
    graphs.rejected_weighted_edges(read_table(spark, base, "weighted_edges")).write.parquet(quarantine_output)
    spanning_forest(spark, base).write.parquet(output)


def shortest_paths_job(spark: SparkSession, base: str, output: str, source: int = 1) -> None:
    """Write ``id<TAB>distance`` lines of hop distances from ``source``."""
    write_vertex_values(shortest_paths(spark, base, source), output)


# Plain SQL stating the same results, over tables named adjacency and weighted_edges.
_ADJ_CTE = """
edges AS (SELECT DISTINCT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency),
vertices AS (SELECT vertex_id AS id FROM adjacency UNION SELECT dst FROM edges)
"""

ADJACENCY_EDGES_SQL = f"WITH {_ADJ_CTE} SELECT src, dst FROM edges"

ADJACENCY_VERTICES_SQL = f"""WITH {_ADJ_CTE}
SELECT v.id AS vertex_id, a.vertex_id IS NOT NULL AS has_row,
       coalesce(len(list_distinct(a.neighbors)), 0) AS out_degree,
       (SELECT count(*) FROM edges e WHERE e.dst = v.id) AS in_degree
FROM vertices v LEFT JOIN adjacency a ON a.vertex_id = v.id"""

_COMPONENTS_CTE = f"""{_ADJ_CTE},
sym AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(v, l) AS (SELECT id, id FROM vertices UNION SELECT s.b, r.l FROM reach r JOIN sym s ON s.a = r.v),
labels AS (SELECT v AS vertex_id, min(l) AS component FROM reach GROUP BY v)
"""

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {_COMPONENTS_CTE} SELECT vertex_id, component FROM labels"

COMPONENT_SIZES_SQL = f"WITH RECURSIVE {_COMPONENTS_CTE} SELECT component, count(*) AS size FROM labels GROUP BY component"

EDGE_LIST_COMPONENTS_SQL = """WITH RECURSIVE
sym AS (SELECT src AS a, dst AS b FROM weighted_edges UNION SELECT dst, src FROM weighted_edges),
vertices AS (SELECT a AS id FROM sym UNION SELECT b FROM sym),
reach(v, l) AS (SELECT id, id FROM vertices UNION SELECT s.b, r.l FROM reach r JOIN sym s ON s.a = r.v)
SELECT v AS vertex_id, min(l) AS component FROM reach GROUP BY v"""

_BFS_CTE = f"""{_ADJ_CTE},
bfs(v, d) AS (SELECT id, 0 FROM vertices WHERE id = 1
              UNION SELECT e.dst, b.d + 1 FROM bfs b JOIN edges e ON e.src = b.v
              WHERE b.d < (SELECT count(*) FROM vertices)),
dist AS (SELECT v, min(d) AS d FROM bfs GROUP BY v)
"""

SHORTEST_PATHS_SQL = f"""WITH RECURSIVE {_BFS_CTE}
SELECT id AS vertex_id, CAST(coalesce(d, 2147483647) AS BIGINT) AS distance FROM vertices LEFT JOIN dist ON dist.v = vertices.id"""

REACHABILITY_SUMMARY_SQL = f"""WITH RECURSIVE {_BFS_CTE}
SELECT CAST(1 AS BIGINT) AS source, count(*) AS n_reached, CAST(max(d) AS BIGINT) AS max_hops FROM dist"""

DEGREE_DISTRIBUTION_SQL = f"""WITH {_ADJ_CTE},
degrees AS (SELECT v.id, coalesce(len(list_distinct(a.neighbors)), 0) AS out_degree,
                   (SELECT count(*) FROM edges e WHERE e.dst = v.id) AS in_degree
            FROM vertices v LEFT JOIN adjacency a ON a.vertex_id = v.id)
SELECT out_degree, in_degree, count(*) AS n_vertices FROM degrees GROUP BY out_degree, in_degree"""

TRIANGLE_COUNTS_SQL = """
WITH edges AS (SELECT DISTINCT vertex_id AS src, unnest(neighbors) AS dst FROM adjacency),
vertices AS (SELECT vertex_id FROM adjacency UNION SELECT dst FROM edges),
links AS (SELECT src AS u, dst AS v FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
degrees AS (SELECT u, count(*) AS degree FROM links GROUP BY u),
closed AS (SELECT x.u, count(*) AS n FROM links x JOIN links y ON x.u = y.u AND x.v < y.v JOIN links z ON z.u = x.v AND z.v = y.v GROUP BY x.u)
SELECT vertex_id, coalesce(degree, 0) AS degree, coalesce(n, 0) AS triangles,
       CASE WHEN degree > 1 THEN coalesce(n, 0) / (degree * (degree - 1) / 2) END AS clustering
FROM vertices LEFT JOIN degrees d ON d.u = vertex_id LEFT JOIN closed c ON c.u = vertex_id"""
