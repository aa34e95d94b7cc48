"""Connected components and PageRank, implemented with only joins and partial aggregates."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from stockpot.scratch import materialize, materialize_table

_ITERATIONS_PER_CHECK = 6

# Over-relaxing each update by this much roughly halves the iterations on an undirected graph.
_MOMENTUM = 0.15

# Relative floating-point error of a very large sum, which further iterations cannot reduce.
_SUMMATION_EPSILON = 1e-11

# Up to this many nodes, broadcast the masses to avoid shuffling the edges.
_MAX_BROADCAST_NODES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` representative.

    Each iteration contracts every node into its lowest-hashing neighbour, which shrinks any graph
    by a constant factor on average. Even a long chain therefore takes only O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for salt in count():
        edges = materialize_table(
            edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
            "edges",
        )
        if mappings and edges.isEmpty():
            break
        a_has_priority = _merge_priority("a", salt) <= _merge_priority("b", salt)
        mapping = materialize_table(
            edges.withColumn(
                "winner", when(a_has_priority, col("a")).otherwise(col("b"))
            )
            .select(explode(array("a", "b")).alias("node"), "winner")
            .groupBy("node")
            .agg(min_by("winner", _merge_priority("winner", salt)).alias("component")),
            "merges",
        )
        mappings.append(mapping)
        edges = _relabel(_relabel(edges, "a", mapping), "b", mapping).where("a != b")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute each ``node``'s ``rank`` and number of ``neighbours`` from edges ``(a, b, weight)``.

    Edges are undirected and listed once. An isolated node distributes its rank over all nodes.
    Ranks sum to 1, and each is within a relative error of ``tolerance`` of its converged value.

    The iteration solves ``mass = 1 + damping * inflow``. Normalizing the masses to sum to 1
    accounts for the isolated nodes, and a residual within x implies a relative error below x.
    """
    directed_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", "weight"
    )
    directed_edges = materialize_table(
        directed_edges.toDF("node", "target", "weight"), "arcs"
    )
    degrees = materialize_table(
        directed_edges.groupBy("node").agg(
            F.sum("weight").alias("strength"), F.count("*").alias("neighbours")
        )
    )
    transition_weight = (damping * col("weight") / col("strength")).alias("share")
    transitions = directed_edges.join(degrees, "node").select(
        "node", "target", transition_weight
    )
    # Zero-weight self-loops give each iteration access to the node's previous masses.
    transitions = materialize(
        transitions.union(degrees.selectExpr("node", "node", "0D"))
    )
    use_broadcast = degrees.count() <= _MAX_BROADCAST_NODES

    initial_mass = lit(1 / (1 - damping))
    masses = degrees.select(
        "node", initial_mass.alias("previous"), initial_mass.alias("mass")
    )
    residual = 1.0
    while residual > tolerance / 2:
        for _ in range(_ITERATIONS_PER_CHECK):
            masses = _run_pagerank_iteration(
                transitions, broadcast(masses) if use_broadcast else masses
            )
        masses = materialize_table(masses, "masses")
        residual = masses.agg(F.max("residual")).first()[0] or 0.0

    masses = masses.selectExpr("node", "previous AS mass")
    all_nodes = nodes.join(degrees, "node", "left").join(masses, "node", "left")
    all_nodes = all_nodes.fillna({"neighbours": 0, "mass": 1.0})
    total_mass = all_nodes.agg(F.sum("mass")).first()[0] or 1.0
    return all_nodes.select(
        "node", "neighbours", (col("mass") / total_mass).alias("rank")
    )


def _run_pagerank_iteration(transitions: DataFrame, masses: DataFrame) -> DataFrame:
    """Return each node's updated ``mass``, its ``previous`` mass and the latter's ``residual``."""
    is_self_loop = col("node") == col("target")
    contributions = transitions.join(masses, "node").groupBy("target")
    aggregated = contributions.agg(
        (1 + F.sum(col("share") * col("mass"))).alias("due"),
        F.max(when(is_self_loop, col("mass"))).alias("previous"),
        F.max(when(is_self_loop, col("previous"))).alias("older"),
    )
    new_mass = col("due")
    return aggregated.select(
        col("target").alias("node"),
        (new_mass + _MOMENTUM * (new_mass - col("older"))).alias("mass"),
        "previous",
        (F.abs(new_mass - col("previous")) - _SUMMATION_EPSILON * new_mass).alias(
            "residual"
        ),
    )


def _merge_priority(node_col: str, salt: int) -> Column:
    """Return a salted hash of the node ID, or the ID itself in the first iteration.

    Starting with the ID helps because many graphs are stars centred on their lowest node.
    """
    return xxhash64(node_col, lit(salt)) if salt else col(node_col)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("merged_into")
    )
    relabelled = df.join(lookup, column, "left")
    return relabelled.withColumn(column, coalesce("merged_into", column)).select(
        df.columns
    )
