"""Co-occurrence, linking, connected components and centrality, built on joins and aggregations.

No operator collects a node's neighbours in one place, so high-degree nodes are safe to process.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.operators.joins import lookup
from sluice.storage.scratch import materialize, replace_materialized

_TILE_SIDE = 64
_CHECKPOINT_INTERVAL = 6


def pair_counts(
    groups: DataFrame, members_col: str, timestamp_col: str | None = None
) -> DataFrame:
    """Return the co-occurrence count (``together``) and latest time (``last``) per pair ``a <= b``.

    ``members_col`` is an array column. A self-pair counts the groups containing that member. Every
    pair is generated, but no single task explodes a large group: each group's pair matrix is split
    into square tiles, which are aggregated and shuffled across the cluster before being exploded.
    """
    tile_size = _TILE_SIDE
    member_sets = groups.select(
        *alias_columns(
            members=F.sort_array(F.array_distinct(members_col)),
            last=(
                F.col(timestamp_col) if timestamp_col else F.lit(None).cast("timestamp")
            ),
        )
    ).filter("size(members) > 0")
    tiles = (
        member_sets.selectExpr(
            "*", f"explode(sequence(1, size(members), {tile_size})) AS top"
        )
        .selectExpr("*", f"explode(sequence(top, size(members), {tile_size})) AS left")
        .selectExpr(
            f"slice(members, top, {tile_size}) a",
            f"slice(members, left, {tile_size}) b",
            "last",
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("together"), F.max("last").alias("last"))
    )
    pairs = (
        tiles.withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .filter("a <= b")
    )
    return pairs.groupBy("a", "b").agg(
        F.sum("together").alias("together"), F.max("last").alias("last")
    )


def with_jaccard(counts: DataFrame) -> DataFrame:
    """Add the Jaccard similarity to the output of ``pair_counts``, dropping self-pairs."""
    counts = materialize(counts, "pair-counts")
    totals = counts.filter("a = b")
    pairs = counts.filter("a < b")
    for side in ("a", "b"):
        pairs = lookup(
            pairs, totals.selectExpr(side, f"together AS {side}_total"), [side]
        )
    return pairs.selectExpr(
        "a",
        "b",
        "together",
        "together / (a_total + b_total - together) AS jaccard",
        "last",
    )


def links_by_shared_pair(memberships: DataFrame) -> DataFrame:
    """Return edges connecting a member's nodes across groups that share at least two members.

    ``memberships`` has one row per ``group`` and ``member``, with a unique long ``node``. Two
    groups with two common members form a 4-cycle. Enumerating member pairs or group pairs would be
    quadratic in the largest group or the most frequent member. Instead, each cycle is found once,
    from its highest-degree vertex (Chiba and Nishizeki, 1985), so the cost per membership is the
    smaller of its group degree and member degree.
    """
    members = memberships.groupBy("member").agg(
        _degree_order_key(F.count("*"), F.min("node"), 0).alias("m")
    )
    shared = lookup(memberships, members.filter("m.degree > 1"), ["member"], "inner")
    by_group = Window.partitionBy("group")
    group_order_key = _degree_order_key(
        F.count("*").over(by_group), F.min("node").over(by_group), 1
    )
    bipartite_edges = shared.select("node", "m", group_order_key.alias("g")).filter(
        "g.degree > 1"
    )
    bipartite_edges = materialize(bipartite_edges, "memberships")
    arcs = bipartite_edges.selectExpr("node", "stack(2, m, g, g, m) AS (via, end)")

    # A wedge is a path top - via - end. Two wedges with the same endpoints form a 4-cycle.
    top_arcs = arcs.filter("end > via").selectExpr(
        "via.id AS via", "end AS top", "node AS top_node"
    )
    end_arcs = arcs.selectExpr("via.id AS via", "end", "node AS end_node")
    wedges = top_arcs.join(end_arcs, "via").filter("end < top")
    wedges = wedges.selectExpr("top.id AS top", "end.id AS end", "top_node", "end_node")
    cycles = (
        wedges.groupBy("top", "end")
        .agg(
            *alias_columns(
                n=F.count("*"), top_hub=F.min("top_node"), end_hub=F.min("end_node")
            )
        )
        .filter("n > 1")
    )
    # If the endpoints are groups, both nodes belong to one member and are linked directly. If they
    # are members, each member's nodes are linked to the one with the minimum id.
    edges_sql = """
        if(top % 2 = 1,
           array((top_node AS u, end_node AS v)),
           array((top_node AS u, top_hub AS v), (end_node AS u, end_hub AS v)))
    """
    return lookup(wedges, cycles, ["top", "end"], "inner").selectExpr(
        f"inline({edges_sql})"
    )


def _degree_order_key(degree: Column, min_node: Column, is_group: int) -> Column:
    return F.struct(*alias_columns(degree=degree, id=min_node * 2 + is_group))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``'s minimum node id, omitting those root nodes.

    Edges are ``u, v``. Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until the graph is a star forest, which takes few iterations even for very long chains.
    """
    links = edges.filter("u != v").selectExpr(
        "greatest(u, v) AS node", "least(u, v) AS parent"
    )
    links = materialize(links.distinct(), "components")
    while not _is_star_forest(links):
        links = replace_materialized(
            links, _small_star(_large_star(links)), "components"
        )
    return links.withColumnRenamed("parent", "component")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    return lookup(links, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    joined = lookup(links, _min_parents(links), ["node"])
    relinked = joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return relinked.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    nodes = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_child) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the ``neighbours`` count, ``strength`` and PageRank ``score`` of every ``node``.

    Edges are undirected ``u, v, weight``, each listed once. The transition matrix of such a graph
    has real eigenvalues, so Chebyshev acceleration applies and needs about a third of the steps of
    plain power iteration. Iteration stops once the residual guarantees that every score is within
    a relative ``tolerance`` of the exact solution.
    """
    edges = materialize(edges, "edges")
    arcs = edges.selectExpr("stack(2, u, v, v, u) AS (node, target)", "weight")
    nodes = arcs.groupBy("node").agg(
        *alias_columns(neighbours=F.count("*"), strength=F.sum("weight"))
    )
    nodes = materialize(nodes, "nodes")
    n_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if not n_nodes:
        return nodes.withColumn("score", F.lit(0.0))

    # Zero-weight self-loops pass each node's state through the same shuffle as its incoming scores.
    arcs = arcs.unionByName(nodes.selectExpr("node", "node AS target", "0L AS weight"))
    restart = (1 - damping) / n_nodes
    initial_score = restart + F.col("strength") * (damping / total_strength)
    state = nodes.withColumns({"score": initial_score, "previous": initial_score})
    step = 0
    while True:
        checkpoint = state
        for step in range(step + 1, step + 1 + _CHECKPOINT_INTERVAL):
            state = _pagerank_step(
                state, arcs, restart, damping, _chebyshev_weight(step, damping)
            )
        state = replace_materialized(checkpoint, state, "scores")
        if _relative_error_bound(state, restart, damping) <= tolerance:
            return state.selectExpr(*nodes.columns, "previous + residual AS score")


def _pagerank_step(
    state: DataFrame, arcs: DataFrame, restart: float, damping: float, relaxation: float
) -> DataFrame:
    state_cols = ("neighbours", "strength", "score", "previous")
    aggregated = (
        lookup(arcs, state, ["node"], "inner")
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.expr(
                f"{restart}D + {damping}D * sum(weight * score / strength) AS walked"
            ),
            *(
                F.expr(f"max(if(weight = 0, {name}, NULL)) AS own_{name}")
                for name in state_cols
            ),
        )
    )
    return aggregated.selectExpr(
        "node",
        "own_neighbours AS neighbours",
        "own_strength AS strength",
        f"own_previous + {relaxation}D * (walked - own_previous) AS score",
        "own_score AS previous",
        "walked - own_score AS residual",
    )


def _chebyshev_weight(step: int, damping: float) -> float:
    """Return a 1-based step's over-relaxation factor, from a ratio of Chebyshev polynomials."""
    if step == 1:
        return 1.0
    angle = math.acosh(1 / damping)
    return 2 / damping * math.cosh((step - 1) * angle) / math.cosh(step * angle)


def _relative_error_bound(state: DataFrame, restart: float, damping: float) -> float:
    """Return the tighter of two upper bounds on the maximum relative error of the scores.

    The error is a non-negative operator applied to the residual. That operator maps the restart
    vector to the exact scores and scales the strengths by ``1 / (1 - damping)``. Bounding the
    residual by a multiple of either vector therefore bounds the error.
    """
    max_residual, max_scaled_residual, min_scaled_score = state.selectExpr(
        "max(abs(residual))",
        "max(abs(residual) / strength)",
        "min(previous / strength)",
    ).first()
    error = max_scaled_residual / (1 - damping)
    strength_bound = (
        error / (min_scaled_score - error) if min_scaled_score > error else math.inf
    )
    return min(max_residual / restart, strength_bound)
