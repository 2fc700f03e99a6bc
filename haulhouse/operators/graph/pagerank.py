"""Weighted PageRank."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns
from haulhouse.operators.combine import lookup_join
from haulhouse.sources.scratch import IterationStore

_STEPS_PER_CHECKPOINT = 12
_TERMS = [f"term_{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Scores sum to 1, each with relative error within ``tolerance``.

    ``edges`` are directed from ``src`` to ``dst``, both of which must be in ``nodes``, and have a positive
    ``weight``. Dangling nodes distribute their score uniformly across all nodes.

    The scores are proportional to the solution of ``x = 1 + A x``, where ``A`` is the damped transition
    matrix (Del Corso, Gullí and Romani, "Fast PageRank computation via a sparse linear system", 2005).
    This form needs no global sum per iteration, so several iterations run as one job. Their results are then
    combined to minimize the residual, as in GMRES, which saves over half of the iterations.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    store = IterationStore(nodes.sparkSession)
    weighted_edges = store.save(
        "weighted", edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )
    out_weights = store.save(
        "senders",
        weighted_edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("outflow")
        ),
    )
    transitions = lookup_join(
        weighted_edges.withColumnRenamed("src", "node"), out_weights, ["node"]
    ).select(
        "node", "dst", (damping * F.col("weight") / F.col("outflow")).alias("passes")
    )

    # Dangling nodes affect no other node, so they are only included in the final step.
    non_dangling_transitions = transitions.join(
        out_weights.select(F.col("node").alias("dst")), "dst", "left_semi"
    )
    solution = _solve(store, out_weights, non_dangling_transitions, tolerance)
    contributions = transitions.join(solution, "node").select(
        alias_columns(node="dst", x=F.col("passes") * F.col("x"))
    )
    base_scores = store.save("nodes", nodes.select("node", F.lit(1.0).alias("x")))
    raw_scores = store.save(
        "unscaled",
        contributions.unionByName(base_scores)
        .groupBy("node")
        .agg(F.sum("x").alias("x")),
    )
    total = raw_scores.agg(F.sum("x")).first()[0]
    return store.finish(raw_scores.select("node", (F.col("x") / total).alias("score")))


def _solve(
    store: IterationStore, nodes: DataFrame, transitions: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``x = 1 + A x`` iteratively and return ``x`` for each ``node``."""
    # Extra self-loops carry each node's previous results into the next iteration.
    self_loops = nodes.select(
        alias_columns(node="node", dst="node", passes=F.lit(0.0), keeps=F.lit(1.0))
    )
    links = store.save(
        "links", transitions.withColumn("keeps", F.lit(0.0)).unionByName(self_loops)
    )
    state = nodes.select("node", *alias_columns(x=F.lit(0.0), residual=F.lit(1.0)))
    can_extrapolate = True

    # If all residuals are at most r, the relative error of each x, and therefore of their sum, is at most r.
    while not state.filter(F.abs("residual") > tolerance / 2).isEmpty():
        terms = store.save("terms", _with_residual_terms(state, links))
        weights = _least_residual_weights(terms) if can_extrapolate else None
        can_extrapolate = weights is not None
        state = _combine_terms(
            terms, weights if can_extrapolate else np.ones(_STEPS_PER_CHECKPOINT)
        )
    return state


def _with_residual_terms(state: DataFrame, links: DataFrame) -> DataFrame:
    """Add the residual's Krylov terms ``r``, ``A r``, ``A A r``, ... Each step shifts them left and appends one."""
    *leading_terms, last_term = _TERMS
    carry_factor = F.col("keeps")
    step_aggs = [
        F.sum(carry_factor * F.col("x")).alias("x"),
        *(
            F.sum(carry_factor * F.col(next_term)).alias(term)
            for term, next_term in zip(leading_terms, _TERMS[1:])
        ),
        F.sum(F.col("passes") * F.col(last_term)).alias(last_term),
    ]
    dst_node = F.col("dst").alias("node")
    terms = state.select(
        "node", "x", *(F.col("residual").alias(term) for term in _TERMS)
    )
    for _ in leading_terms:
        terms = lookup_join(links, terms, ["node"]).groupBy(dst_node).agg(*step_aggs)
    return terms


def _least_residual_weights(terms: DataFrame) -> np.ndarray | None:
    """Return the term weights that minimize the residual norm, or None if they would not at least halve it.

    If extrapolation stalls, the solver falls back to plain iteration (all weights 1), which always converges.
    """
    values = F.array(*_TERMS)
    by_term = terms.select(F.posexplode(values), *_TERMS).groupBy("pos")
    inner_products = by_term.agg(
        *(F.sum(F.col("col") * F.col(term)) for term in _TERMS)
    )
    gram = np.array([row[1:] for row in sorted(inner_products.collect())])

    # Adding term i to x subtracts (term i - term i+1) from the residual.
    diff_matrix = np.eye(len(_TERMS), _STEPS_PER_CHECKPOINT) - np.eye(
        len(_TERMS), _STEPS_PER_CHECKPOINT, k=-1
    )
    normal_matrix = diff_matrix.T @ gram @ diff_matrix
    rhs = diff_matrix.T @ gram[:, 0]
    scale = np.sqrt(np.maximum(np.diag(normal_matrix), 1e-12 * gram[0, 0]))
    weights = (
        np.linalg.lstsq(
            normal_matrix / np.outer(scale, scale), rhs / scale, rcond=1e-13
        )[0]
        / scale
    )
    residual_coeffs = np.eye(len(_TERMS))[0] - diff_matrix @ weights
    return (
        weights if residual_coeffs @ gram @ residual_coeffs <= gram[0, 0] / 4 else None
    )


def _combine_terms(terms: DataFrame, weights: np.ndarray) -> DataFrame:
    def weighted_sum(coeffs: np.ndarray) -> Column:
        return sum(float(coeff) * F.col(term) for coeff, term in zip(coeffs, _TERMS))

    residual_coeffs = -np.diff([1.0, *weights, 0.0])
    return terms.select(
        "node",
        (F.col("x") + weighted_sum(weights)).alias("x"),
        weighted_sum(residual_coeffs).alias("residual"),
    )
