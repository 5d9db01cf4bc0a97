"""Iterative graph algorithms as loops of joins and aggregates.

Each round is a handful of DataFrame operations.  Round results are cut from
their lineage with reliable checkpoints in the session's shared checkpoint
folder (every round for frontiers and edge sets, every few rounds for
accumulated tables), so plans stay small and a lost executor recomputes only
the rounds since the last checkpoint.  Only small figures (counts, a
fingerprint) come back to the driver.  Reaching the round cap raises instead
of returning partial results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary import session
from tributary.session import checkpoint_dir, written

UNREACHABLE = 2147483647


class NotConverged(RuntimeError):
    """An iterative job hit its round cap before reaching a fixed point."""


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a vertex to the smallest id in its closed neighbourhood."""
    sym = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return sym.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m")).checkpoint()
    moved = edges.join(least, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    centre = least.select(F.col("hi"), F.col("m").alias("lo"))
    return moved.unionByName(centre).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``vertex_id, component``: the smallest vertex id connected to each vertex.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` (direction, repeats and
    self-loops are ignored).  Alternates large-star and small-star contraction
    (Kiveris et al., SoCC 2014), which needs O(log^2 n) rounds even on long
    chains.  Each vertex's edges are summed up by a partial ``min`` aggregate,
    which is checkpointed before the edges are joined to it: both sides of that
    join then come straight from a shuffle, so Spark can split a hub's edges
    over many tasks.  The result is verified exactly before it is returned:
    every edge must join equal labels.
    """
    checkpoint_dir(vertices.sparkSession)
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint()
    )
    before = None
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            labels = _labels(vertices, current).checkpoint()
            if _verified(labels, edges):
                return labels
        before = after
    raise NotConverged(f"connected components did not converge in {max_rounds} rounds")


def _labels(vertices: DataFrame, stars: DataFrame) -> DataFrame:
    pointer = stars.groupBy("hi").agg(F.min("lo").alias("lo"))
    return vertices.join(pointer, vertices["id"] == pointer["hi"], "left").select(
        F.col("id").alias("vertex_id"), F.coalesce(F.col("lo"), F.col("id")).alias("component")
    )


def _verified(labels: DataFrame, edges: DataFrame) -> bool:
    """True when every input edge joins two equal labels.

    Labels are never above their vertex (star edges point to smaller ids) and
    each is a vertex of the same component, so equal labels along every edge
    make each label its component's smallest id.
    """
    lab_s = labels.select(F.col("vertex_id").alias("src"), F.col("component").alias("cs"))
    lab_d = labels.select(F.col("vertex_id").alias("dst"), F.col("component").alias("cd"))
    broken = edges.select("src", "dst").join(lab_s, "src").join(lab_d, "dst").where(F.col("cs") != F.col("cd"))
    return broken.isEmpty()


def _bounded(df: DataFrame, n: int) -> DataFrame:
    """Broadcast ``df`` when its counted size ``n`` is within the broadcast limit."""
    return F.broadcast(df) if n <= session.MAX_BROADCAST_ROWS else df


def hop_distances(
    vertices: DataFrame, edges: DataFrame, source: int, max_rounds: int | None = None, consolidate_every: int = 16
) -> DataFrame:
    """``vertex_id, distance`` (fewest directed edges from ``source``) for reached vertices only.

    Breadth-first: each round joins the newest frontier to the edges, drops
    vertices already reached and keeps the rest as the next frontier.  A
    frontier whose counted size is within the broadcast limit is broadcast
    to the edges, so the edge table never moves; a larger one is joined with
    a shuffle.  Frontiers are checkpointed (cutting every plan to one round),
    the reached set is the union of the checkpointed frontiers and is
    rewritten as one table every ``consolidate_every`` rounds.  Two Spark
    jobs per round: the checkpoint and its count.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    links = edges.select("src", "dst").distinct().checkpoint()
    start = vertices.where(F.col("id") == F.lit(source)).select(
        F.col("id").alias("vertex_id"), F.lit(0).cast("long").alias("distance")
    )
    reached = start.checkpoint()
    frontier, n_front = reached, reached.count()
    n_reached = n_front
    if n_front == 0:
        return reached
    cap = max_rounds if max_rounds is not None else vertices.count() + 1
    for step in range(1, cap + 1):
        front = _bounded(frontier, n_front)
        nxt = (
            front.join(links, front["vertex_id"] == links["src"])
            .select(F.col("dst").alias("vertex_id"))
            .distinct()
            .join(_bounded(reached.select("vertex_id"), n_reached), "vertex_id", "left_anti")
            .select("vertex_id", F.lit(step).cast("long").alias("distance"))
            .checkpoint()
        )
        n_front = nxt.count()
        if n_front == 0:
            return reached
        n_reached += n_front
        reached = reached.unionByName(nxt)
        if step % consolidate_every == 0:
            reached = reached.checkpoint()
        frontier = nxt
    raise NotConverged(f"breadth-first search did not finish in {cap} rounds")


def weighted_distances(
    vertices: DataFrame, edges: DataFrame, source: int, max_rounds: int | None = None, consolidate_every: int = 8
) -> DataFrame:
    """``vertex_id, distance`` (least total weight from ``source``) for reached vertices only; none if ``vertices`` lacks it."""
    known = [r["id"] for r in vertices.where(F.col("id") == F.lit(source)).select("id").limit(1).collect()]
    return distances_from_sources(edges, known, max_rounds, consolidate_every).select("vertex_id", "distance")


def distances_from_sources(
    edges: DataFrame, sources: Sequence[int], max_rounds: int | None = None, consolidate_every: int = 8
) -> DataFrame:
    """``source, vertex_id, hops, distance`` for every vertex that each of ``sources`` reaches, itself included.

    ``hops`` is the fewest edges and ``distance`` the least total weight of a
    path over ``edges`` (``src, dst, weight``, weights non-negative).  A source
    given twice counts once; one that no edge names reaches only itself.

    Frontier Bellman-Ford keyed by source and vertex, so all sources share
    every round: a round relaxes only the edges leaving vertices whose distance
    just improved, keeps strict improvements, and the search stops when none
    remain.  A vertex is first reached in the round that equals its hops.  The
    improvements are checkpointed each round (two Spark jobs: the checkpoint
    and its count); the distance table is kept in memory and checkpointed every
    ``consolidate_every`` rounds, which bounds its plan and the recomputation
    after a lost executor.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    key = ["source", "vertex_id"]
    rows = [(s, s, 0, 0.0) for s in dict.fromkeys(sources)]
    best = spark.createDataFrame(rows, "source long, vertex_id long, hops long, distance double").checkpoint()
    frontier, n_front, n_best = best, len(rows), len(rows)
    if not rows:
        return best
    links = edges.select("src", "dst", "weight").checkpoint()
    held: list[DataFrame] = []
    # A shortest path leaves each vertex once at most; one more round finds that nothing improves.
    cap = max_rounds if max_rounds is not None else links.select("src").distinct().count() + 1
    for step in range(1, cap + 1):
        offers = (
            _bounded(frontier, n_front)
            .join(links, F.col("vertex_id") == F.col("src"))
            .groupBy("source", F.col("dst").alias("vertex_id"))
            .agg(F.min(F.col("distance") + F.col("weight")).alias("offer"))
        )
        marked = (
            offers.join(_bounded(best, n_best), key, "left")
            .where(F.col("distance").isNull() | (F.col("offer") < F.col("distance")))
            .select(*key, F.coalesce("hops", F.lit(step)).alias("hops"), F.col("offer"), F.col("distance").isNull().alias("new"))
            .checkpoint()
        )
        for df in held[:-1]:
            df.unpersist()
        held = held[-1:]
        counts = marked.agg(F.count(F.lit(1)).alias("n"), F.count_if("new").alias("n_new")).first()
        n_front = counts["n"]
        if n_front == 0:
            result = best.checkpoint()
            for df in held:
                df.unpersist()
            return result
        n_best += counts["n_new"]
        frontier = marked.select(*key, "hops", F.col("offer").alias("distance"))
        best = best.join(_bounded(frontier.select(*key), n_front), key, "left_anti").unionByName(frontier)
        if step % consolidate_every == 0:
            best = best.checkpoint()
        else:
            best = best.persist()
            held.append(best)
    raise NotConverged(f"weighted shortest paths did not finish in {cap} rounds")


def page_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, max_rounds: int = 1000, check_every: int = 10) -> DataFrame:
    """``vertex_id, rank``: PageRank over the distinct directed ``edges``; ranks sum to 1.

    Vertices without out-edges spread their rank over all vertices.  That adds
    the same amount everywhere, so it only scales the solution of ``value = 1 +
    damping * shares of the neighbours' values``, which the rounds approach
    from below and the end scales to 1.  One Spark job takes ``check_every``
    rounds: the edges are shuffled once for all of them, and the values move
    once a round, since they arrive where the next round needs them.  The loop
    ends when no value still gains a noticeable part of itself in a round.
    """
    links = edges.select("src", "dst").distinct()
    shares = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    links = written(links.join(shares, "src").join(vertices.select(F.col("id").alias("src")), "src", "left_semi"))

    def next_values(values: DataFrame) -> DataFrame:
        # A vertex that no edge leads to has no row and keeps the value 1.
        given = links.join(values.select(F.col("vertex_id").alias("src"), F.col("value").alias("given")), "src", "left")
        more = F.sum(F.col("share") * F.coalesce("given", F.lit(1.0)))
        return given.groupBy(F.col("dst").alias("vertex_id")).agg((more + 1.0).alias("value"))

    values = vertices.select(F.col("id").alias("vertex_id"), F.lit(1.0).alias("value")).limit(0)
    for _ in range(0, max_rounds, check_every):
        for _ in range(check_every):
            before, values = values, next_values(values)
        gain = F.col("value") - F.coalesce("before", F.lit(1.0))
        values = written(values.join(before.withColumnRenamed("value", "before"), "vertex_id", "left").select("vertex_id", "value", gain.alias("gain")))
        most = values.agg(F.max(F.col("gain") / F.col("value"))).first()[0]
        if most is None or most <= tolerance * (1 - damping):
            ids = vertices.select(F.col("id").alias("vertex_id"))
            ranks = written(ids.join(values, "vertex_id", "left").select("vertex_id", F.coalesce("value", F.lit(1.0)).alias("value")))
            return ranks.select("vertex_id", (F.col("value") / F.lit(ranks.agg(F.sum("value")).first()[0])).alias("rank"))
    raise NotConverged(f"page rank did not converge in {max_rounds} rounds")


def _part_roots(first: DataFrame) -> DataFrame:
    """``p, root`` from the links ``p, q`` that every part took first: the part all of its chain ends in.

    Such chains end in two parts that took the same link; the smaller one is the
    root.  Every step doubles the length of the way that is behind each part.
    """
    back = first.select(F.col("p").alias("q"), F.col("q").alias("back"))
    ends_here = (F.col("back") == F.col("p")) & (F.col("p") < F.col("q"))
    roots = written(first.select("p", "q").join(back, "q").select("p", F.when(ends_here, F.col("p")).otherwise(F.col("q")).alias("root")))
    while True:
        ahead = roots.select(F.col("p").alias("root"), F.col("root").alias("next"))
        jumped = written(roots.join(ahead, "root").select("p", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        roots = jumped.select("p", "root")
        if jumped.where("moved").isEmpty():
            return roots


def spanning_forest(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``a, b, weight``: the minimum spanning forest of undirected links (``src, dst, weight``), with ``a < b``.

    Of links between the same two vertices the lightest counts; equal weights
    are ordered by the smaller, then the larger end, so the forest is unique.
    Boruvka's method: every part of the graph takes its first outgoing link,
    parts that a link joins become one, and of all links between two parts only
    the first goes on.  The parts at least halve in number each round.
    """
    link = F.struct("weight", "a", "b")
    ends = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight")
    least = ends.groupBy("a", "b").agg(F.min("weight").alias("weight"))
    left = written(least.select(F.col("a").alias("p"), F.col("b").alias("q"), link.alias("link")))
    chosen = left.select("link").limit(0)
    for _ in range(max_rounds):
        if left.isEmpty():
            return chosen.select("link.a", "link.b", "link.weight")
        sides = left.select("p", "q", "link").unionByName(left.select(F.col("q").alias("p"), F.col("p").alias("q"), "link"))
        first = written(sides.groupBy("p").agg(F.min(F.struct("link", "q")).alias("first")).select("p", "first.q", "first.link"))
        chosen = chosen.unionByName(first.select("link").distinct())
        parts = _part_roots(first)
        of = lambda end: parts.select(F.col("p").alias(end), F.col("root").alias(f"{end}_part"))
        moved = left.join(of("p"), "p").join(of("q"), "q").where("p_part != q_part")
        p, q = F.least("p_part", "q_part").alias("p"), F.greatest("p_part", "q_part").alias("q")
        left = written(moved.groupBy(p, q).agg(F.min("link").alias("link")))
    raise NotConverged(f"the spanning forest was not finished in {max_rounds} rounds")


def triangle_counts(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``vertex_id, degree, triangles, clustering`` of every vertex (``id``), from distinct undirected links ``a, b``.

    Every link is directed from its end of lower degree to the other one, which
    leaves each vertex, hubs included, at most ``sqrt(2 * links)`` outgoing
    links; a triangle is then found once, from its lowest vertex.
    ``clustering`` is the share of a vertex's pairs of neighbours that are
    linked, null if it has fewer than two neighbours.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("id"))
    degrees = written(ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")))
    place = lambda end: degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"{end}_place"))
    placed = links.join(place("a"), "a").join(place("b"), "b")
    low, high = F.least("a_place", "b_place").alias("low"), F.greatest("a_place", "b_place").alias("high")
    directed = written(placed.select(low, high).select(F.col("low.id").alias("low"), F.col("high.id").alias("high"), F.col("high").alias("place")))
    second = directed.select("low", F.col("high").alias("far"), F.col("place").alias("far_place"))
    open_pairs = directed.join(second, "low").where(F.col("place") < F.col("far_place")).select("low", "high", "far")
    closing = directed.select(F.col("low").alias("high"), F.col("high").alias("far"))
    corners = open_pairs.join(closing, ["high", "far"]).select(F.explode(F.array("low", "high", "far")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    counted = vertices.select("id").join(degrees, "id", "left").join(triangles, "id", "left").na.fill(0, ["degree", "triangles"])
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return counted.select(F.col("id").alias("vertex_id"), "degree", "triangles", F.when(F.col("degree") > 1, F.col("triangles") / pairs).alias("clustering"))


def _shuffled_rank(value: Column, salt: int) -> Column:
    """A random-like rank for each 64-bit id, no two the same; applied to a rank, it gives the id back."""
    low = value.bitwiseAND(F.lit(0xFFFFFFFF))
    return value.bitwiseXOR(F.shiftleft(F.hash(F.lit(salt), low).cast("long"), 32))


def strongly_connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``vertex_id, component, size``: the smallest id among the vertices (``id``) that each one reaches and is reached by.

    Every vertex gets a random-like rank, a single number, since ranks are most
    of what moves and is written in each round.  The least rank that reaches a
    vertex and the least rank it reaches are passed along the directed edges
    (``src, dst``) until both stand still.  Vertices of one component have both in
    common, so edges between vertices that differ in one are cut, and where the
    two are the same vertex, its component is complete.  The rest goes on with
    new ranks; as with random pivots in sorting, few such passes are needed.
    A pass takes as many rounds as the longest path that a rank travels.
    """
    left = written(edges.where("src != dst").select("src", "dst").distinct())
    done = vertices.select("id").limit(0).select("id", F.col("id").alias("pivot"))
    rounds = 0
    for salt in range(max_rounds):
        # Only a vertex with edges both ways can share a cycle.
        left = written(left.join(left.select(F.col("dst").alias("src")).distinct(), "src", "left_semi"))
        left = written(left.join(left.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        if left.isEmpty():
            break
        ranked = _shuffled_rank(F.col("id"), salt)
        ids = left.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        marks = written(ids.select("id", ranked.alias("from"), ranked.alias("to"), F.lit(True).alias("from_new"), F.lit(True).alias("to_new")))
        while True:
            rounds += 1
            if rounds > max_rounds:
                raise NotConverged(f"strongly connected components did not converge in {max_rounds} rounds")
            ahead = marks.where("from_new").select(F.col("id").alias("src"), F.col("from").alias("mark"))
            back = marks.where("to_new").select(F.col("id").alias("dst"), F.col("to").alias("mark"))
            nothing = F.lit(None).cast(marks.schema["from"].dataType)
            sent = (
                left.join(ahead, "src").select(F.col("dst").alias("id"), F.col("mark").alias("from_offer"), nothing.alias("to_offer"))
                .unionByName(left.join(back, "dst").select(F.col("src").alias("id"), nothing.alias("from_offer"), F.col("mark").alias("to_offer")))
            )
            offers = sent.groupBy("id").agg(F.min("from_offer").alias("from_offer"), F.min("to_offer").alias("to_offer"))
            better = lambda side: F.coalesce(F.col(f"{side}_offer") < F.col(side), F.lit(False)).alias(f"{side}_new")
            marks = written(
                marks.drop("from_new", "to_new").join(offers, "id", "left")
                .select("id", F.least("from", "from_offer").alias("from"), F.least("to", "to_offer").alias("to"), better("from"), better("to"))
            )
            if marks.where("from_new or to_new").isEmpty():
                break
        complete = F.col("from") == F.col("to")
        done = done.unionByName(marks.where(complete).select("id", _shuffled_rank(F.col("from"), salt).alias("pivot")))
        open_marks = marks.where(~complete)
        of = lambda end: open_marks.select(F.col("id").alias(end), F.struct("from", "to").alias(f"{end}_marks"))
        left = written(left.join(of("src"), "src").join(of("dst"), "dst").where("src_marks = dst_marks").select("src", "dst"))
    grouped = written(vertices.select("id").join(done, "id", "left").select("id", F.coalesce("pivot", "id").alias("pivot")))
    sizes = grouped.groupBy("pivot").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("size"))
    return grouped.join(sizes, "pivot").select(F.col("id").alias("vertex_id"), "component", "size")
