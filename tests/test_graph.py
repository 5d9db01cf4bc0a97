from __future__ import annotations

import heapq
from collections import deque

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.operators import graph
from tributary.sources import graphs
from tributary.sources.tables import ADJACENCY

# A ring with a tail, a star and a lone vertex.
EXAMPLE = {3: [5, 8], 5: [3, 11], 8: [3, 11], 11: [5, 8, 14], 14: [11, 17], 17: [14], 20: [23, 26, 29], 23: [20], 26: [20], 29: [20], 31: []}


def adjacency(spark, lists):
    return spark.createDataFrame(list(lists.items()), ADJACENCY)


def components_of(spark, lists):
    adj = adjacency(spark, lists)
    out = graph.connected_components(graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj))
    return {r["vertex_id"]: r["component"] for r in out.collect()}


def hops_of(spark, lists, source):
    adj = adjacency(spark, lists)
    out = graph.hop_distances(graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj), source)
    return {r["vertex_id"]: r["distance"] for r in out.collect()}


def test_example_components(spark):
    assert components_of(spark, EXAMPLE) == {v: 3 if v < 20 else 20 if v < 31 else 31 for v in EXAMPLE}


def test_example_hops(spark):
    assert hops_of(spark, EXAMPLE, 3) == {3: 0, 5: 1, 8: 1, 11: 2, 14: 3, 17: 4}
    assert hops_of(spark, EXAMPLE, 23) == {20: 1, 23: 0, 26: 2, 29: 2}
    assert hops_of(spark, EXAMPLE, 42) == {}


def test_odd_adjacency(spark):
    # null list, empty list, self-loop, repeated neighbour, neighbour without a row
    lists = {1: None, 2: [], 3: [3, 4, 4], 5: [99]}
    assert components_of(spark, lists) == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 99: 5}
    verts = {r["vertex_id"]: (r["has_row"], r["out_degree"], r["in_degree"]) for r in graphs.adjacency_vertices(adjacency(spark, lists)).collect()}
    assert verts == {1: (True, 0, 0), 2: (True, 0, 0), 3: (True, 2, 1), 4: (False, 0, 1), 5: (True, 1, 0), 99: (False, 0, 1)}


def test_long_chain_converges(spark):
    n = 200
    lists = {i: [i + 1] for i in range(n)}
    got = components_of(spark, lists)
    assert set(got.values()) == {0} and len(got) == n + 1


def union_find(lists):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, vs in lists.items():
        find(u)
        for v in vs or []:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(st.integers(0, 40), st.lists(st.integers(0, 40), max_size=4), min_size=1, max_size=25))
def test_components_match_union_find(spark, lists):
    assert components_of(spark, lists) == union_find(lists)


@settings(max_examples=6, deadline=None)
@given(st.dictionaries(st.integers(0, 30), st.lists(st.integers(0, 30), max_size=3), min_size=1, max_size=20), st.integers(0, 30))
def test_hops_match_bfs(spark, lists, source):
    verts = set(lists) | {v for vs in lists.values() for v in vs}
    want = {}
    if source in verts:
        want[source] = 0
        queue = deque([source])
        while queue:
            u = queue.popleft()
            for v in lists.get(u) or []:
                if v not in want:
                    want[v] = want[u] + 1
                    queue.append(v)
    assert hops_of(spark, lists, source) == want


def dijkstra(edges, source):
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, float("inf")):
            continue
        for v, w in adj.get(u, []):
            if d + w < dist.get(v, float("inf")):
                dist[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return dist


def weighted(spark, edges, source):
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    verts = graphs.edge_vertex_ids(df)
    out = graph.weighted_distances(verts, graphs.usable_weighted_edges(df), source)
    return {r["vertex_id"]: r["distance"] for r in out.collect()}


def test_weighted_example_and_dirty_weights(spark):
    edges = [(1, 2, 5.0), (1, 3, 1.0), (3, 2, 1.0), (2, 4, 2.0), (4, 5, None), (4, 6, float("nan")), (4, 7, -1.0), (2, 4, 9.0), (4, 4, 0.0)]
    assert weighted(spark, edges, 1) == {1: 0.0, 2: 2.0, 3: 1.0, 4: 4.0}
    bad = graphs.rejected_weighted_edges(spark.createDataFrame(edges, "src long, dst long, weight double")).collect()
    assert sorted(r["reason"] for r in bad) == ["nan_weight", "negative_weight", "null_weight"]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15), st.integers(0, 6)), min_size=1, max_size=40))
def test_weighted_matches_dijkstra(spark, triples):
    edges = [(s, d, float(w)) for s, d, w in triples]
    got = weighted(spark, edges, edges[0][0])
    want = dijkstra(edges, edges[0][0])
    assert got == pytest.approx(want)


def test_round_caps_raise_instead_of_returning_partial_results(spark):
    lists = {i: [i + 1] for i in range(30)}
    adj = adjacency(spark, lists)
    verts, edges = graphs.adjacency_vertex_ids(adj), graphs.adjacency_edges(adj)
    with pytest.raises(graph.NotConverged):
        graph.hop_distances(verts, edges, 0, max_rounds=5)
    with pytest.raises(graph.NotConverged):
        graph.connected_components(verts, edges, max_rounds=1)
    weighted_edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(30)], "src long, dst long, weight double")
    with pytest.raises(graph.NotConverged):
        graph.weighted_distances(graphs.edge_vertex_ids(weighted_edges), weighted_edges, 0, max_rounds=5)


def test_weighted_paths_on_the_edge_table_match_dijkstra(spark, data_root):
    from tributary.plans import graph_jobs

    base = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{base}/weighted_edges.parquet").collect()
    usable = [(r["src"], r["dst"], r["weight"]) for r in raw if r["weight"] is not None and r["weight"] == r["weight"] and r["weight"] >= 0]
    want = dijkstra(usable, 1)
    got = {r["vertex_id"]: r["distance"] for r in graph_jobs.weighted_shortest_paths(spark, base, 1).collect()}
    assert {v: d for v, d in got.items() if d is not None} == pytest.approx(want)
    assert {v for v, d in got.items() if d is None} == ({r["src"] for r in raw} | {r["dst"] for r in raw} | {1}) - set(want)


def plain_hops(edges, source):
    hops, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for s, d, _ in edges:
            if s == u and d not in hops:
                hops[d] = hops[u] + 1
                queue.append(d)
    return hops


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12), st.integers(0, 6)), max_size=40), st.lists(st.integers(0, 14), max_size=5))
def test_many_sources_match_single_searches(spark, triples, sources):
    edges = [(s, d, float(w)) for s, d, w in triples]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    found = graph.distances_from_sources(graphs.usable_weighted_edges(df), sources).collect()
    want = {(s, v): (plain_hops(edges, s)[v], d) for s in sources for v, d in dijkstra(edges, s).items()}
    assert {(r.source, r.vertex_id): (r.hops, r.distance) for r in found} == want
    assert len(found) == len(want)


def test_reachability_of_the_edge_table(spark, small_dir):
    from tributary.plans import graph_jobs

    raw = spark.read.parquet(f"{small_dir}/weighted_edges.parquet").collect()
    usable = [(r.src, r.dst, r.weight) for r in raw if r.weight is not None and r.weight >= 0]
    found = {r.source: tuple(r)[1:] for r in graph_jobs.edge_list_reachability(spark, small_dir, [1, 5, 1, -7]).collect()}
    for source in (1, 5, -7):
        distances = dijkstra(usable, source)
        want = (len(distances), max(plain_hops(usable, source).values()), pytest.approx(max(distances.values())))
        assert found.pop(source) == want
    assert not found
