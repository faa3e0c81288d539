"""Iterative graph algorithms on edge DataFrames.

Every pass is checkpointed to a table, which truncates the lineage and limits recomputation after
an executor loss to part of one pass. Each checkpoint is deleted once the next one is written.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log2,
    struct,
    when,
    xxhash64,
)

from lanemart.errors import ConvergenceError
from lanemart.operators.frames import union_all
from lanemart.operators.joins import Lookup
from lanemart.scratch import materialize, successive_copies

_STEPS_PER_PASS = 6
_MAX_PASSES = 2_000
# The fraction of its score that the hub distributes per step. A value below 1 damps oscillation.
_HUB_OUTFLOW = 0.75


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], not_converged: Column
) -> DataFrame:
    """Apply ``step`` to ``state`` until the aggregate ``not_converged`` is no longer true."""
    with successive_copies(state.sparkSession) as checkpoint:
        for _ in range(_MAX_PASSES):
            for _ in range(_STEPS_PER_PASS):
                state = step(state)
            state = checkpoint(state)
            if not state.agg(not_converged).first()[0]:
                return materialize(state)
    raise ConvergenceError(
        f"no fixed point after {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, within a relative ``tolerance``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight`` and no
    self-loops. Score from restarts and dangling nodes is redistributed uniformly through a virtual
    hub node, so each step is a single join and aggregation, with no global sum to wait for.
    """
    node_count = nodes.count()
    transitions = materialize(_transition_weights(nodes, edges, damping, node_count))
    is_hub = col("source.node").isNull()

    def update_scores(scores: DataFrame) -> DataFrame:
        return (
            transitions.join(scores, "source")
            .groupBy("target")
            .agg(
                F.sum(col("share") * col("score")).alias("score"),
                F.max(when(col("source") == col("target"), col("score"))).alias(
                    "before"
                ),
            )
            .withColumnRenamed("target", "source")
        )

    # If no score changes by more than a fraction of the hub's per-node contribution, that fraction
    # bounds every score's relative error. Normalizing the scores to sum to 1 can double the error.
    hub_contribution = F.max(when(is_hub, col("before"))) * (
        _HUB_OUTFLOW / max(node_count, 1)
    )
    max_delta = F.max(when(~is_hub, F.abs(col("score") - col("before"))))
    initial_scores = transitions.filter("source = target").select(
        "source", lit(1.0).alias("score")
    )
    scores = iterate_until_converged(
        initial_scores, update_scores, max_delta > hub_contribution * (tolerance / 2)
    ).filter(~is_hub)
    normalized_score = col("score") / scores.agg(F.sum("score")).scalar()
    return scores.select("source.node", normalized_score.alias("score"))


def _transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Return the single-step transition probability from each source to each target."""
    hub = lit(None).cast(nodes.schema["node"].dataType)
    node = col("node")

    def build_transitions(
        df: DataFrame, source: Column, target: Column, probability: Column | float
    ) -> DataFrame:
        return df.select(
            struct(source.alias("node")).alias("source"),
            struct(target.alias("node")).alias("target"),
            lit(probability).alias("share"),
        )

    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    weighted_edges = edges.withColumnRenamed("source", "node").join(out_weights, "node")
    restart_prob = when(isnull("outflow"), 1.0).otherwise(1 - damping)
    return union_all(
        [
            build_transitions(
                weighted_edges,
                node,
                col("target"),
                damping * col("weight") / col("outflow"),
            ),
            build_transitions(
                nodes.join(out_weights, "node", "left"), node, hub, restart_prob
            ),
            build_transitions(nodes, hub, node, _HUB_OUTFLOW / max(node_count, 1)),
            build_transitions(nodes.sparkSession.range(1), hub, hub, 1 - _HUB_OUTFLOW),
            # A zero-weight self-loop carries each node's previous score into the next step.
            build_transitions(nodes, node, node, 0.0),
        ]
    )


def connected_components(nodes: DataFrame, node_tokens: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest node (``group_id``) and ``group_size``.

    ``node_tokens`` has distinct rows of a ``node`` and a non-null ``token``. Nodes that share a
    token are connected. Both inputs are read more than once.

    Each pass merges every node into a neighbour and drops the resulting self-loops. This
    contraction shrinks the graph by a constant factor, so even a long chain takes few passes, and
    a fully contracted component needs no further work.
    """
    leaders_by_pass = []
    with successive_copies(node_tokens.sparkSession) as checkpoint:
        edges = checkpoint(_star_edges(node_tokens))
        for seed in count():
            leaders_by_pass.append(materialize(_choose_leaders(edges, seed)))
            edges = checkpoint(
                _contract_edges(edges, Lookup.measured(leaders_by_pass[-1]))
            )
            if edges.isEmpty():
                break

    roots = leaders_by_pass.pop().select("node", col("leader").alias("root"))
    for leaders in reversed(leaders_by_pass):
        root_lookup = Lookup.measured(roots.withColumnRenamed("node", "leader"))
        root = coalesce("root", "leader").alias("root")
        roots = materialize(
            root_lookup.attach_to(leaders, ["leader"]).select("node", root)
        )

    components = roots.groupBy("root").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    members = Lookup.measured(components).attach_to(roots, ["root"], "inner")
    return nodes.join(members, "node", "left").select(
        "node",
        coalesce("first", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _star_edges(node_tokens: DataFrame) -> DataFrame:
    """Connect each token's nodes to the smallest one, using n - 1 edges instead of all pairs."""
    centres = (
        node_tokens.groupBy("token")
        .agg(F.min("node").alias("left"), _merge_priority().alias("left_pull"))
        .filter("left_pull > 0")
    )
    edges = Lookup.measured(materialize(centres)).attach_to(
        node_tokens, ["token"], "inner"
    )
    return edges.filter("node != left").select(
        "left", "left_pull", col("node").alias("right"), lit(0).alias("right_pull")
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose the leader that each node merges into, from among itself and its neighbours.

    High-degree nodes take priority, so a star contracts at once. A per-pass hash breaks ties.
    """
    candidates = (
        struct(
            col(f"{endpoint}_pull").alias("pull"),
            xxhash64(lit(seed), endpoint).alias("lot"),
            col(endpoint).alias("node"),
        )
        for endpoint in ("left", "right")
    )
    endpoints = explode(array("left", "right")).alias("node")
    return (
        edges.select(endpoints, greatest(*candidates).alias("claim"))
        .groupBy("node")
        .agg(F.max("claim")["node"].alias("leader"), _merge_priority().alias("pull"))
    )


def _contract_edges(edges: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    edges = edges.select("left", "right")
    for endpoint in ("left", "right"):
        joined = leaders.attach_to(
            edges.withColumnRenamed(endpoint, "node"), ["node"], "inner"
        )
        edges = joined.withColumn(endpoint, struct("leader", "pull")).select(
            "left", "right"
        )
    left = least("left", "right")
    right = greatest("left", "right")
    return (
        edges.filter("left.leader != right.leader")
        .groupBy(left["leader"].alias("left"), right["leader"].alias("right"))
        .agg(
            F.max(left["pull"]).alias("left_pull"),
            F.max(right["pull"]).alias("right_pull"),
        )
    )


def _merge_priority() -> Column:
    """Return an aggregate for floor(log2(group size)), which is 0 for a single-row group."""
    return log2(F.count("*")).cast("int")
