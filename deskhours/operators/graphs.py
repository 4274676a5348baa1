"""Iterative graph algorithms on DataFrames.

Iterations use only aggregations and equi-joins, so a high-degree node's neighbours are never
collected into one row. Each iteration is checkpointed to shared storage, which truncates lineage
and tolerates executor loss. There is no iteration limit; the loops run until convergence.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deskhours.functions.arithmetic import zero_if_null
from deskhours.operators.joins import join_skewed
from deskhours.workspace import (
    Materializer,
    materialize,
    new_folder_path,
    scratch,
    store,
)


def _checkpoint_iteration(
    df: DataFrame, label: str, not_converged: Column, keep: Materializer = materialize
) -> tuple[DataFrame, bool]:
    """Checkpoint an iteration and report, in the same pass, whether any row has not converged."""
    observation = Observation()
    checkpointed = keep(
        df.observe(observation, F.count_if(not_converged).alias("rows")), label
    )
    return checkpointed, observation.get["rows"] > 0


def _with_min_neighbour(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum ``other`` in ``edges`` for each row's ``node``, or null."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    return join_skewed(df, min_neighbours, ["node"], "left")


def connected_components(
    edges: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is the component's minimum.

    ``edges`` has two non-null columns. This is the alternating large-star, small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
    grows, and a chain of n nodes takes about log n iterations, each checkpointed by ``keep``.
    """
    src, dst = edges.columns
    edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    edges, has_changes = _checkpoint_iteration(
        edges.distinct(), "links", F.lit(True), keep
    )
    while has_changes:
        reversed_edges = edges.select(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        # Large star: reconnect a node's larger neighbours to its minimum neighbour.
        large_star = _with_min_neighbour(reversed_edges, edges).select(
            F.col("other").alias("node"),
            F.coalesce("lowest", "node").alias("other"),
            F.col("lowest").isNotNull().alias("moved"),
        )
        # Small star: keep only a node's minimum neighbour and reconnect the others to it.
        is_min_edge = F.col("other") == F.col("lowest")
        small_star = _with_min_neighbour(large_star, large_star)
        small_star = small_star.groupBy(
            F.when(is_min_edge, F.col("node")).otherwise(F.col("other")).alias("node"),
            F.col("lowest").alias("other"),
        ).agg(F.bool_or(F.col("moved") | ~is_min_edge).alias("moved"))
        edges, has_changes = _checkpoint_iteration(
            small_star, "stars", F.col("moved"), keep
        )
    return edges.select("node", F.col("other").alias("root"))


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, hops, source`` for every reachable node, using a multi-source BFS.

    ``memberships`` holds distinct ``node, place`` rows and ``sources`` distinct ``node`` rows. Two
    nodes are one hop apart if they share a place, and ties resolve to the minimum source. The
    search traverses the bipartite node-place graph, which avoids a self-join on place. Each hop
    writes only the newly reached nodes.
    """
    shared = memberships.groupBy("place").count().filter(F.col("count") > 1)
    memberships = materialize(
        join_skewed(memberships, shared, ["place"], "semi"), "shared-places"
    )
    min_source = F.min("source").alias("source")
    path = new_folder_path(sources.sparkSession, "reached")
    frontier = store(
        sources.select("node", F.col("node").alias("source")), f"{path}/hops=0"
    )
    schema = frontier.withColumn("hops", F.lit(0)).schema
    visited = memberships.limit(0)
    with scratch(sources.sparkSession, "places") as keep:
        for hops in count(1):
            if frontier.isEmpty():
                break
            # The frontier's places are new or were visited one hop ago, and the members of the new
            # ones are new or on the frontier, so the anti-joins only need the previous hop.
            frontier_places = (
                memberships.join(frontier, "node").groupBy("place").agg(min_source)
            )
            visited = keep(frontier_places.join(visited, "place", "anti"), "places")
            reached = (
                join_skewed(memberships, visited, ["place"])
                .groupBy("node")
                .agg(min_source)
            )
            frontier = store(
                reached.join(frontier, "node", "anti"), f"{path}/hops={hops}"
            )
    return (
        sources.sparkSession.read.schema(schema)
        .parquet(path)
        .select("node", "hops", "source")
    )


def _pointer_jump(state: DataFrame, total_cols: Sequence[str]) -> DataFrame:
    """Propagate each node's totals to its ancestor, then double its ancestor pointer's distance."""
    ancestor_state = state.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "steps", "lowest_above").alias("above"),
    )
    # Totals keep accumulating in a cycle and may overflow; they are not used for its members.
    sums = F.struct(*(F.try_sum(total).alias(total) for total in total_cols))
    descendant_sums = state.groupBy(F.col("ancestor").alias("node")).agg(
        sums.alias("below")
    )
    # Join nodes without an ancestor to themselves to avoid skew on the null join key.
    joined = (
        state.withColumn("has_ancestor", F.col("ancestor").isNotNull())
        .withColumn("ancestor", F.coalesce("ancestor", "node"))
        .join(ancestor_state, "ancestor")
        .join(descendant_sums, "node", "left")
    )
    ancestor_steps = F.when(F.col("has_ancestor"), F.col("above.steps")).otherwise(0)
    min_ancestor = F.least("lowest_above", "above.lowest_above")
    is_ancestor = F.col("below").isNotNull()
    changed = (is_ancestor != F.col("is_ancestor")) | (
        min_ancestor != F.col("lowest_above")
    )
    return joined.withColumns(
        {
            **{
                total: F.try_add(total, zero_if_null(f"below.{total}"))
                for total in total_cols
            },
            "ancestor": F.col("above.ancestor"),
            "steps": F.col("steps") + ancestor_steps,
            "lowest_above": min_ancestor,
            "is_ancestor": is_ancestor,
            "changed": changed,
        }
    ).drop("has_ancestor", "above", "below")


def descendant_totals(nodes: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``depth`` and the sums of ``value_cols`` over its descendants.

    ``nodes`` has a unique ``node`` and a ``parent`` that is null or one of the nodes. Cycles are
    allowed: any node that leads into a cycle is a descendant of each member and has a null depth.

    The transitive closure would be quadratic for a long chain, so this uses pointer jumping: each
    node propagates its accumulated totals to the ancestor 1, 2, 4, ... levels up. This keeps one
    row per node and takes about log(depth) iterations.
    """
    total_cols = {name: f"total_{name}" for name in value_cols}
    state = nodes.select(
        "node",
        *value_cols,
        *(F.col(name).alias(total) for name, total in total_cols.items()),
        F.col("parent").alias("ancestor"),
        F.col("parent").isNotNull().cast("long").alias("steps"),
        F.col("node").alias("lowest_above"),
        F.lit(True).alias("is_ancestor"),
    )
    state, has_changes = _checkpoint_iteration(state, "hierarchy", F.lit(True))
    while has_changes:
        next_state = _pointer_jump(state, list(total_cols.values()))
        state, has_changes = _checkpoint_iteration(
            next_state, "hierarchy", F.col("changed")
        )

    # Only cycle members are still ancestors. Each cycle is identified by its minimum member.
    members = state.filter("is_ancestor").select(
        F.col("node").alias("ancestor"), "lowest_above"
    )
    cycle_totals = (
        state.drop("lowest_above")
        .join(members, "ancestor")
        .groupBy("lowest_above")
        .agg(F.struct(*(F.sum(name).alias(name) for name in value_cols)).alias("cycle"))
    )

    def sum_descendants(name: str) -> Column:
        cycle_total = F.when(F.col("is_ancestor"), F.col(f"cycle.{name}"))
        return (cycle_total.otherwise(F.col(total_cols[name])) - F.col(name)).alias(
            name
        )

    depth = F.when(F.col("ancestor").isNull(), F.col("steps").cast("int"))
    return join_skewed(state, cycle_totals, ["lowest_above"], "left").select(
        "node", depth.alias("depth"), *map(sum_descendants, value_cols)
    )
