"""Iterative solvers for PageRank-style score propagation over a graph.

Both solvers find ``score[dst] = base[dst] + sum(share * score[src])`` for all nodes at once, given
``nodes`` as ``(node, base)`` and ``edges`` as ``(src, dst, share)``. Bases must be positive, and
shares must be non-negative and make propagated scores decay. Each node tracks the *residual* of its
equation, which bounds the error, so iteration stops when every score is provably within the
relative ``tolerance`` of the solution rather than after a fixed number of steps.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from postlens.primitives.graphs import ConvergenceError
from postlens.primitives.joins import measure_size, skew_safe_join
from postlens.primitives.reuse import cached, materialise
from postlens.session import (
    ROWS_PER_SLICE,
    SHUFFLE_PARTITIONS,
    overridden,
    get_shuffle_partitions,
)

# A pass runs this many steps as one query, between two checkpoints.
_STEPS_PER_PASS = 10
_MAX_PASSES = 100


class _StepCoefficients(NamedTuple):
    """Coefficients of a score update: ``gain * residual + momentum * previous update``."""

    gain: float = 1.0
    momentum: float = 0.0


def solve_flow(nodes: DataFrame, edges: DataFrame, tolerance: float) -> DataFrame:
    """Solve for the scores of an arbitrary graph by fixed-point iteration.

    The error is within ``tolerance`` once no residual exceeds that fraction of its node's base,
    or once no score increases in a pass by more than that fraction of its first-pass increase.

    Only interior nodes, which have both incoming and outgoing edges, take part in every step.
    Source nodes contribute everything in the first step, and sink nodes can receive all their
    contributions in the last.
    """
    edges = materialise(edges.select("src", "dst", "share"))
    edges_with_base = skew_safe_join(
        edges, nodes.selectExpr("node AS src", "base"), ["src"]
    )
    endpoints_sql = (
        "stack(2, src, true, NULL, dst, false, share * base) AS (node, sends, inflow)"
    )
    node_flows = (
        edges_with_base.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(expr("bool_or(sends) AS sends"), expr("sum(inflow) AS residual"))
    )
    initial_state = materialise(nodes.join(node_flows, "node", "left"))
    interior_nodes = initial_state.filter("sends AND residual IS NOT NULL")
    interior_ids = measure_size(interior_nodes.select("node"))
    interior_out_edges = skew_safe_join(
        edges, interior_ids.named("src"), ["src"], "semi"
    )

    error_sql = (
        "least(max(residual / scale), max((score - previous) / ifnull(opening, score)))"
    )
    converged = _iterate(
        interior_nodes.selectExpr("node", "base AS scale", "base AS score", "residual"),
        skew_safe_join(interior_out_edges, interior_ids.named("dst"), ["dst"], "semi"),
        itertools.repeat(_StepCoefficients()),
        f"{error_sql} > {tolerance}",
        steps_taken=1,
    )

    source_nodes = initial_state.filter("sends AND residual IS NULL").select(
        "node", "base"
    )
    src_scores = converged.selectExpr("node AS src", "score").union(source_nodes)
    contributions = skew_safe_join(edges, src_scores, ["src"]).selectExpr(
        "dst", "share * score"
    )
    score_terms = initial_state.selectExpr("node", "base AS score").union(contributions)
    return materialise(score_terms.groupBy("node").agg(expr("sum(score) AS score")))


def solve_undirected_flow(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve for scores when shares come from symmetric weights, in about a third of the steps.

    ``nodes`` also has a ``scale`` column: a positive eigenvector of the propagation matrix with
    eigenvalue ``damping``. All eigenvalues are then real and within ``damping`` of zero, as
    Chebyshev iteration requires, and the scale bounds the error even at very high-degree nodes.
    """
    error_sql = f"max(abs(residual) / scale) * {damping / (1 - damping)}"
    limit_sql = f"{tolerance / (1 + tolerance)} * min((score + residual) / scale)"
    initial_state = nodes.selectExpr("node", "scale", "0d AS score", "base AS residual")
    converged = _iterate(
        initial_state, edges, _chebyshev_steps(damping), f"{error_sql} > {limit_sql}"
    )
    return converged.selectExpr("node", "score + residual AS score")


def _chebyshev_steps(damping: float) -> Iterator[_StepCoefficients]:
    """Yield coefficients for the Chebyshev semi-iterative method of Golub and Varga (1961)."""
    yield _StepCoefficients()
    gain = 2.0
    while True:
        gain = 1 / (1 - damping**2 * gain / 4)
        yield _StepCoefficients(gain, gain - 1)


def _iterate(
    nodes: DataFrame,
    edges: DataFrame,
    steps: Iterator[_StepCoefficients],
    unconverged_sql: str,
    steps_taken: int = 0,
) -> DataFrame:
    """Iterate while the aggregate predicate ``unconverged_sql`` holds for the state after a pass.

    ``nodes`` holds each node's ``scale``, and its ``score`` and ``residual`` after ``steps_taken``
    steps of the first pass. The returned state also has each score as of the first pass
    (``opening``) and the previous pass (``previous``).
    """
    spark = nodes.sparkSession
    initial_cols = ("0d AS move", "double(NULL) AS opening", "0d AS previous")
    state = materialise(nodes.selectExpr("*", *initial_cols))
    self_loops = state.selectExpr("node", "node AS dst", "double(NULL) AS share")
    routes = materialise(
        edges.selectExpr("src AS node", "dst", "share").union(self_loops)
    )

    degrees = routes.groupBy("node").count()
    num_edges, max_degree = degrees.selectExpr(
        "ifnull(sum(count), 0)", "ifnull(max(count), 0)"
    ).first()
    rows_per_slice = ROWS_PER_SLICE.of(spark)
    # Each step's shuffle has a cost per pair of tasks, so use no more than the edges can keep busy.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_edges / rows_per_slice)
    )
    num_partitions = min(get_shuffle_partitions(spark), max_partitions)
    keys = ["node"]
    if max_degree > rows_per_slice:
        state, routes = _salt_hub_nodes(state, routes, degrees, rows_per_slice)
        keys.append("slice")
    settings: dict[str, object] = {SHUFFLE_PARTITIONS: num_partitions}
    if num_edges < num_partitions * rows_per_slice:
        # Whole-stage codegen compiles each step separately, which does not pay off for short tasks.
        settings["spark.sql.codegen.wholeStage"] = False

    with overridden(spark, settings), cached(
        routes.repartition(num_partitions, *keys)
    ) as cached_routes:
        for pass_index in range(_MAX_PASSES):
            for step in itertools.islice(
                steps, _STEPS_PER_PASS - (0 if pass_index else steps_taken)
            ):
                state = _advance(state, cached_routes, keys, step)
            state = materialise(state)
            if not state.selectExpr(unconverged_sql).first()[0]:
                return state
            first_pass_score = coalesce("opening", "score")
            state = state.withColumns(
                {"opening": first_pass_score, "previous": col("score")}
            )
    raise ConvergenceError(f"scores were still moving after {_MAX_PASSES} passes")


def _salt_hub_nodes(
    state: DataFrame, routes: DataFrame, degrees: DataFrame, rows_per_slice: int
) -> tuple[DataFrame, DataFrame]:
    """Add each node's salt bucket count (``slices``) and hash its routes into those buckets."""
    salt_counts = degrees.selectExpr(
        "node", f"ceil(count / {rows_per_slice}) AS slices"
    )
    hubs = measure_size(salt_counts.filter("slices > 1"))
    state, routes = (
        skew_safe_join(df, hubs, ["node"], "left").fillna({"slices": 1})
        for df in (state, routes)
    )
    return state, routes.selectExpr(
        "* EXCEPT (slices)", "pmod(xxhash64(dst), slices) AS slice"
    )


def _advance(
    state: DataFrame, routes: DataFrame, keys: list[str], step: _StepCoefficients
) -> DataFrame:
    """Update every score and propagate the delta along the edges into the neighbours' residuals.

    A node's own state is carried by its self-loop, the route with a null share, so that the step
    reads the state once and costs one shuffle. ``routes`` is not reshuffled.
    """
    delta_sql = f"({step.gain}d * residual + {step.momentum}d * move)"
    state_exprs = {
        name: name for name in state.columns if name not in ("node", "residual")
    }
    state_exprs |= {"move": delta_sql, "score": f"score + {delta_sql}"}
    state_aggs = (
        expr(f"max(IF(share IS NULL, {sql}, NULL)) {name}")
        for name, sql in state_exprs.items()
    )
    residual = expr(
        f"sum(coalesce(share * {delta_sql}, residual - {delta_sql})) AS residual"
    )
    if "slice" in keys:
        state = state.selectExpr("*", "explode(sequence(0, slices - 1)) AS slice")
    messages = routes.join(state.hint("shuffle_hash"), keys)
    return messages.groupBy(expr("dst AS node")).agg(*state_aggs, residual)
