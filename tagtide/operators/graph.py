"""Graph algorithms implemented as iterative joins and aggregations.

No step collects a node's neighbours: high-degree nodes are partially aggregated before the shuffle, and salted or split
by adaptive query execution (AQE) in joins. Each iteration is checkpointed to shared storage and replaces the previous
one, so losing an executor only requires recomputing part of one iteration.
"""

import itertools
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    nvl2,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.operators.joins import null_safe_join, with_group_aggregates
from tagtide.operators.network import Network
from tagtide.sinks.scratch import release, store

_RANK_STEPS_PER_PASS = 8
_HOPS_PER_PASS = 3


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, group`` for every linked node, where ``group`` is the smallest node in its connected component.

    Each link only needs to appear in one direction. Uses the alternating large-star/small-star algorithm (Kiveris et
    al., 2014), which rewires edges towards smaller nodes until every component is a star. The edge count never grows,
    and long paths converge in few iterations.
    """
    endpoints = greatest("node", "neighbour").alias("node"), least(
        "node", "neighbour"
    ).alias("neighbour")
    edges = store(links.select(*endpoints).filter("node > neighbour").distinct())
    while not _is_star_forest(edges):
        large_star = (
            _with_min_neighbour(_symmetrise_edges(edges))
            .filter("neighbour > node")
            .select("neighbour", "lowest")
        )
        small_star = _with_min_neighbour(
            large_star.toDF("node", "neighbour")
        ).selectExpr(
            "if(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        edges = store(small_star.distinct(), replacing=[edges])
    return edges.union(edges.select("neighbour", "neighbour").distinct()).toDF(
        "node", "group"
    )


def find_dense_communities(
    network: Network, resolution: float = 1.0, min_density: float = 0.2
) -> DataFrame:
    """Detect communities by parallel greedy modularity agglomeration and return ``node, group``.

    A group merges into the higher-volume neighbour that gives the largest modularity gain. In a very large graph any
    edge exceeds its expected weight, so the density between the two groups (weight over the product of their volumes)
    must also be at least ``min_density`` times the internal density of each. Subsets of a clique of any size pass this
    check; hubs and incidental edges do not.

    A group cannot be both a merge source and a merge target in the same iteration. A seeded hash picks its role, so a
    chain of proposed merges contracts along its whole length rather than from one end.
    """
    total_volume = network.volumes().agg(F.sum("volume")).first()[0]
    assignments = []
    scratch_tables = []
    current = network
    while True:
        volumes = store(current.volumes())
        proposals = store(
            _select_merge_targets(
                current, volumes, resolution / (total_volume or 1), min_density
            ),
            replacing=[volumes],
        )
        if proposals.dropna().isEmpty():
            break
        assignments.append(
            store(_resolve_merges(proposals, len(assignments)), replacing=[proposals])
        )
        current = current.contracted(assignments[-1])
        release(*scratch_tables)
        scratch_tables = current.tables()

    # Compose the assignments in reverse, smallest table first, so only the final join has a row for every node.
    groups = proposals.selectExpr("node", "node AS `group`")
    for assignment in reversed(assignments):
        groups = null_safe_join(
            assignment.toDF("node", "via"), groups.toDF("via", "group"), ["via"]
        ).drop("via")
    return store(groups, replacing=[proposals, *assignments, *scratch_tables])


def pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return each node's total weight and PageRank as ``node, weight, score``.

    Iteration stops when no node's residual exceeds ``tolerance`` times the teleport term, which bounds the relative
    error of every score by ``tolerance``. Symmetric edges allow Chebyshev acceleration (Golub and Varga, 1961), which
    converges in about a third as many steps as power iteration.
    """
    volumes = store(network.volumes().drop("inside"))
    num_nodes, mean_volume = volumes.agg(count("*"), avg("volume")).first()
    # Zero-weight self-loops carry each node's own scores forward, which avoids a second join in every step.
    edges = store(
        network.links.unionByName(
            volumes.selectExpr("node", "node AS neighbour", "0L AS weight")
        )
    )

    # Scores are scaled to a mean of 1 until the final normalisation.
    initial_score = 1 - damping + damping * col("volume") / lit(mean_volume)
    state = volumes.withColumns({"score": initial_score, "previous": initial_score})
    factors = _chebyshev_factors(damping)
    exceeds_tolerance = F.abs(col("pulled") - col("previous")) > tolerance * (
        1 - damping
    )
    # With blocks, each step reads the scores more than once, so chaining steps would grow the query plan exponentially.
    steps = _RANK_STEPS_PER_PASS if network.blocks is None else 1
    while True:
        previous_state = state
        for factor in itertools.islice(factors, steps):
            state = _pagerank_step(edges, network, state, damping, factor)
        state = store(state, replacing=[previous_state])
        if state.filter(exceeds_tolerance).isEmpty():
            release(volumes, edges)
            return state.select(
                "node",
                col("volume").alias("weight"),
                (col("pulled") / num_nodes).alias("score"),
            )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` for a materialised ``node, parent`` table. A root has no row of its own.

    Uses pointer jumping: each iteration multiplies the distance a pointer spans. Depths are contiguous, so once an
    iteration resolves no new nodes, the rest must lead into cycles and are dropped. Leaves, which are usually the
    majority, skip the iterations and inherit their parent's result in one final jump.
    """
    all_nodes = parents.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS arrived"
    )
    pointers = unresolved = store(
        all_nodes.join(
            parents.selectExpr("parent AS node").distinct(), "node", "left_semi"
        )
    )
    resolved = pointers.limit(0)
    unresolved_count = None
    while True:
        for _ in range(_HOPS_PER_PASS):
            unresolved = _jump_pointers(unresolved, pointers)
        updated = store(unresolved)
        resolved = resolved.unionByName(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
        pointers = resolved.unionByName(unresolved)
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return _jump_pointers(all_nodes, pointers).filter("arrived").drop("arrived")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], ["neighbour"], lowest=F.min(least("node", "neighbour"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), count("*").alias("links"))
    )
    return node_stats.filter("lowest < node AND links > 1").count() == 0


def _jump_pointers(nodes: DataFrame, pointers: DataFrame) -> DataFrame:
    """Advance each node's pointer to the node that its current ancestor points to."""
    next_hops = pointers.toDF("root", "next_root", "further", "next_arrived")
    return null_safe_join(nodes, next_hops, ["root"], "left").select(
        "node",
        coalesce("next_root", "root").alias("root"),
        (col("depth") + zeroifnull("further")).alias("depth"),
        coalesce("next_arrived", lit(True)).alias("arrived"),
    )


def _select_merge_targets(
    network: Network, volumes: DataFrame, null_model_scale: float, min_density: float
) -> DataFrame:
    """Return ``node, host``, where ``host`` is the node's proposed merge target, or null if it has none."""
    # Among the members of a kind connected only through a block, the one with the lowest volume gives the largest gain.
    links = network.anchored_links(2, ["volume", desc("node")], volumes)
    with_volumes = null_safe_join(
        null_safe_join(links, volumes, ["node"]),
        volumes.toDF("neighbour", "facing", "within"),
        ["neighbour"],
    )
    weight = col("weight")
    volume = col("volume")
    neighbour_volume = col("facing")
    gain = weight - lit(null_model_scale) * (volume.cast("double") * neighbour_volume)
    meets_node_density = (
        weight / neighbour_volume >= min_density * col("inside") / volume
    )
    meets_target_density = (
        weight / volume >= min_density * col("within") / neighbour_volume
    )
    is_target_larger = (neighbour_volume > volume) | (
        (neighbour_volume == volume) & (col("neighbour") > col("node"))
    )
    candidate = struct(
        gain, "neighbour", (is_target_larger & meets_target_density).alias("is_open")
    )
    best = F.max(
        when(
            (col("node") != col("neighbour")) & (gain > 0) & meets_node_density,
            candidate,
        )
    )
    return with_volumes.groupBy("node").agg(
        when(best["is_open"], best["neighbour"]).alias("host")
    )


def _resolve_merges(proposals: DataFrame, seed: int) -> DataFrame:
    """Resolve ``node, host`` merge proposals into ``node, group`` so that no node is both a source and a target."""
    roles = proposals.selectExpr(
        "stack(2, node, host, false, host, NULL, true) AS (node, host, is_wanted)"
    )
    is_pinned_target = bool_or("is_wanted") & (xxhash64(lit(seed), "node") < 0)
    planned_merges = (
        roles.dropna(subset="node")
        .groupBy("node")
        .agg(when(~is_pinned_target, F.max("host")).alias("host"))
    )
    targets = planned_merges.withColumn("host", coalesce("host", "node"))
    joined = null_safe_join(
        targets, planned_merges.toDF("host", "hosts_host"), ["host"], "left"
    )
    return joined.select("node", nvl2("hosts_host", "node", "host").alias("group"))


def _chebyshev_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _pagerank_step(
    edges: DataFrame, network: Network, state: DataFrame, damping: float, factor: float
) -> DataFrame:
    """Run one PageRank step. ``pulled`` is the standard update; the new ``score`` extrapolates it by ``factor``."""
    state = state.selectExpr("node", "score", "previous", "score / volume AS share")
    # Without the hint, the planner would broadcast the edges or the scores through the driver in every iteration.
    flows = null_safe_join(edges, state.hint("shuffle_hash"), ["node"]).selectExpr(
        "*", "weight * share AS flow"
    )
    if network.blocks is not None:
        flows = flows.unionByName(network.block_flows(state), allowMissingColumns=True)
    update_sql = f"{1 - damping}D + {damping}D * sum(flow)"
    score_sql, previous_sql = (
        f"max(if(node = neighbour, {name}, NULL))" for name in ("score", "previous")
    )
    return flows.groupBy(col("neighbour").alias("node")).agg(
        expr("sum(weight) AS volume"),
        expr(f"{update_sql} AS pulled"),
        expr(f"{previous_sql} + {factor}D * ({update_sql} - {previous_sql}) AS score"),
        expr(f"{score_sql} AS previous"),
    )
