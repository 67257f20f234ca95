"""Connected components and PageRank as iterative joins. Each pass is checkpointed, so executor loss costs one pass."""

import math
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.joins import ROWS_PER_PART, salt_bucket_count, salted_join
from nightledger.session import session_settings
from nightledger.sources.scratch import written

# Number of propagation steps chained into one job before their results are combined.
_STEPS_PER_PASS = 10

# High-degree nodes are salted up front and all steps share a plan, so a pass is planned and compiled once. Disabling
# inferred filters also lets the next step and the pass's result reuse the same shuffle.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` (the smallest connected node), given undirected edges as two columns.

    Nodes with no edge to another node are omitted. Uses the alternating large-star/small-star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which needs about log(n) passes even on a path graph.
    """
    current_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    current_edges = written(
        current_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while True:
        edge_count, non_star_count = _count_edges_and_non_star_nodes(current_edges)
        if not non_star_count:
            break
        current_edges = written(
            _link_smaller_neighbours(
                _link_larger_neighbours(current_edges, edge_count), edge_count
            )
        )
    return current_edges.union(current_edges.select("low", "low").distinct()).toDF(
        "node", "component"
    )


def _count_edges_and_non_star_nodes(edges: DataFrame) -> tuple[int, int]:
    """Return the number of edges and the number of nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("downward"), F.count("*").alias("degree")
    )
    return tuple(
        degrees.agg(
            F.sum("downward"),
            F.count_if((F.col("downward") > 0) & (F.col("degree") > 1)),
        ).first()
    )


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _link_larger_neighbours(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour (the large-star step)."""
    joined = salted_join(
        edges, _get_min_neighbours(edges, "low"), ["low"], "left", fact_rows=edge_count
    )
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _link_smaller_neighbours(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour (the small-star step)."""
    joined = salted_join(
        edges, _get_min_neighbours(edges, "high"), ["high"], fact_rows=edge_count
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Return each `node` and its weighted PageRank `score`, given distinct edges of `source`, `target` and `weight`.

    Teleportation is uniform, including from dangling nodes, so the scores are proportional to the solution of
    `x = 1 + damping * P @ x`, where `P` is the transition matrix. Once every node's residual is within `tolerance`, so
    is the relative error of every `x`. Each pass propagates the residual several steps and takes the best linear
    combination of them (restarted GMRES), which needs about half the steps of power iteration. Raises ArithmeticError
    if rounding errors stop the residual from decreasing before it reaches the tolerance.
    """
    transitions, state = _build_transitions(nodes, edges, damping, rows_per_part)
    num_partitions = max(
        transitions.rdd.getNumPartitions(), state.rdd.getNumPartitions(), 1
    )
    # Cache the edges partitioned and sorted by the join key, so they are shuffled once rather than in every step.
    transitions = (
        transitions.repartition(num_partitions, "node", "part")
        .sortWithinPartitions("node", "part")
        .persist()
    )
    try:
        prev_residual_norm = math.inf
        while True:
            state, residual_norm, max_residual, total_score = _extrapolate_state(
                _propagate_residuals(state, transitions, num_partitions)
            )
            if max_residual is None or max_residual <= tolerance:
                return state.select(
                    "node", (F.col("x") / F.lit(total_score)).alias("score")
                )
            if not residual_norm < prev_residual_norm:
                raise ArithmeticError(f"The residual stopped falling at {max_residual}")
            prev_residual_norm = residual_norm
    finally:
        transitions.unpersist()


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, rows_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return damped transition probabilities and the initial state. High-degree nodes are salted into `parts` buckets."""
    node_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        salt_bucket_count(F.count("*"), rows_per_part).alias("parts"),
    )
    node_stats = written(
        nodes.select("node").join(node_stats, "node", "left").fillna(1, "parts")
    )
    targets = node_stats.select(
        F.col("node").alias("target"), F.col("parts").alias("target_parts")
    )
    transitions = (
        edges.withColumnRenamed("source", "node")
        .join(node_stats, "node")
        .join(targets, "target")
        .select(
            "node",
            F.pmod(F.xxhash64("target"), "parts").alias("part"),
            *targets.columns,
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
    )
    return written(transitions), node_stats.select(
        "node", "parts", F.lit(0.0).alias("x"), F.lit(1.0).alias("step_0")
    )


def _propagate_residuals(
    state: DataFrame, transitions: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the columns from `step_1` onwards, each computed by propagating the previous step along the edges.

    Each step sends a single value per edge. The steps are pivoted into columns only at the end.
    """
    steps = [
        state.select(
            "node", "parts", F.lit(0).alias("step"), F.col("step_0").alias("value")
        )
    ]
    for step in range(1, _STEPS_PER_PASS + 1):
        salted_sources = steps[-1].selectExpr(
            "node", "value", "explode(sequence(0, parts - 1)) AS part"
        )
        contributions = transitions.join(salted_sources, ["node", "part"]).groupBy(
            "target", "target_parts"
        )
        steps.append(
            contributions.agg(F.lit(step), F.expr("sum(share * value)")).toDF(
                *steps[0].columns
            )
        )
    step_values = reduce(
        DataFrame.union,
        steps,
        state.select("node", "parts", F.lit(-1), "x").toDF(*steps[0].columns),
    )
    step_cols = {-1: "x", **{step: f"step_{step}" for step in range(len(steps))}}
    pivot_exprs = [
        F.expr(f"sum(if(step = {step}, value, 0)) AS {name}")
        for step, name in step_cols.items()
    ]
    with session_settings(
        state.sparkSession,
        {**_STATIC_PLAN_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return written(step_values.groupBy("node", "parts").agg(*pivot_exprs))


def _extrapolate_state(
    propagated: DataFrame,
) -> tuple[DataFrame, float | None, float | None, float | None]:
    """Return the next state, its residual's L1 and max norms, and its sum of `x`; the metrics are None without nodes.

    Adding step N to `x` reduces the residual by the difference of steps N and N+1. Step weights are fitted by least
    squares. Unit weights (power iteration) are used instead if they give a smaller residual, guaranteeing convergence.
    """
    num_steps = _STEPS_PER_PASS
    vectors = [f"(step_{step} - step_{step + 1})" for step in range(num_steps)] + [
        "step_0"
    ]
    index_pairs = list(combinations_with_replacement(range(num_steps + 1), 2))
    dot_products = propagated.selectExpr(
        *[f"coalesce(sum({vectors[i]} * {vectors[j]}), 0)" for i, j in index_pairs]
    ).first()
    gram_matrix = np.zeros((num_steps + 1, num_steps + 1))
    for (i, j), value in zip(index_pairs, dot_products):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    norms = np.sqrt(gram_matrix.diagonal()[:num_steps])
    norms[norms == 0] = 1
    scaled_gram = gram_matrix[:num_steps, :num_steps] / np.outer(norms, norms)
    fitted_weights = (
        np.linalg.lstsq(
            scaled_gram, gram_matrix[:num_steps, num_steps] / norms, rcond=1e-13
        )[0]
        / norms
    )

    def weighted_sum(weights: np.ndarray, terms: list[str]) -> Column:
        return reduce(
            add, [float(weight) * F.expr(term) for weight, term in zip(weights, terms)]
        )

    candidates = [
        (weights, F.col("step_0") - weighted_sum(weights, vectors))
        for weights in (fitted_weights, np.ones(num_steps))
    ]
    candidates = [
        (
            F.col("x") + weighted_sum(weights, [f"step_{n}" for n in range(num_steps)]),
            residual,
        )
        for weights, residual in candidates
    ]
    metrics = propagated.agg(
        *[
            F.array(F.sum(F.abs(residual)), F.max(F.abs(residual)), F.sum(x))
            for x, residual in candidates
        ]
    ).first()
    (x, residual), best_metrics = min(
        zip(candidates, metrics), key=lambda candidate: candidate[1][0] or 0
    )
    return (
        propagated.select("node", "parts", x.alias("x"), residual.alias("step_0")),
        *best_metrics,
    )
