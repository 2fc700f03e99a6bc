"""Resample a corpus to match target domain weights, given probabilistic domain assignments.

A document with t tokens, posteriors p and sampling rate r contributes r * t * p[d] expected tokens to domain d.
Each document has its own rate between 0 and a maximum. Starting from a uniform rate, accelerated projected
gradient descent minimizes the squared error between expected and target token counts.
Each step runs one aggregation and collects only the per-domain totals to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns
from haulhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_texts,
    pack_documents,
    packed_join_key,
)
from haulhouse.llm.domains import DomainClassifier
from haulhouse.llm.tokenizer import Encoder
from haulhouse.sources.scratch import IterationStore

_CHECKPOINT_INTERVAL = 6
_MIN_SHARE = 0.01
_SAMPLING_BUCKETS = 1 << 40

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain ``weights`` for a mixture with ``epochs`` times the corpus token count.

    Each document is sampled at most ``max_rate`` times. Missing weights default to 0. Weights are normalized
    to sum to 1 over the domains known to the classifier.
    """

    weights: Mapping[str, float]
    epochs: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or not 0 <= self.epochs <= self.max_rate
        ):
            raise ValueError(
                "Weights cannot be negative, and epochs must lie between 0 and max_rate."
            )

    def targets(self, domains: list[str]) -> np.ndarray:
        """Return each domain's target as a fraction of corpus tokens, or all zeros if no domain has a weight."""
        weights = np.array([self.weights.get(domain, 0.0) for domain in domains], float)
        return self.epochs * weights / (weights.sum() or 1)


def fit_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    encoder: Encoder,
    config: MixtureConfig,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, ``n_tokens``, ``posteriors`` and fitted sampling ``rate``.

    Fitting stops when every domain is within the relative ``tolerance`` of its target, or when the rates stop
    changing. Infeasible targets yield the closest mixture and log a warning. If no known domain has a weight,
    every rate is ``epochs``. Identical texts get identical rates, and null or empty text counts as one token.
    """
    domain_indices = range(len(classifier.domains))
    scored_df = select_keyed_texts(documents).select(
        *DOCUMENT_KEY_COLUMNS,
        *alias_columns(n_tokens=encoder.count(), posteriors=classifier.posteriors()),
    )
    store = IterationStore(documents.sparkSession)
    initial_rate = F.lit(float(config.epochs))
    state_df = store.save(
        "state", scored_df.withColumns({"rate": initial_rate, "ahead": initial_rate})
    )

    def sum_tokens_by_domain(rate_col: str) -> Column:
        return F.array(
            *(
                F.sum(F.col(rate_col) * F.col("n_tokens") * F.col("posteriors")[index])
                for index in domain_indices
            )
        )

    targets = config.targets(classifier.domains)
    for step in range(max_steps if targets.any() and not state_df.isEmpty() else 0):
        total_tokens, *domain_totals = state_df.agg(
            F.sum("n_tokens"),
            sum_tokens_by_domain("rate"),
            sum_tokens_by_domain("ahead"),
        ).first()
        current_shares, lookahead_shares = np.array(domain_totals) / total_tokens
        if step == 0:
            # Dividing each residual by its domain's size bounds the curvature by 1, so a step size of 1 is safe.
            domain_sizes = np.maximum(current_shares / config.epochs, _MIN_SHARE)
        abs_tolerance = tolerance * np.maximum(targets, _MIN_SHARE)
        if (abs(current_shares - targets) <= abs_tolerance).all():
            break
        if (
            step == max_steps - 1
            or step > 1
            and (abs(lookahead_shares - current_shares) <= abs_tolerance / 100).all()
        ):
            _log.warning(
                "The mix of %s reaches %s, not %s.",
                classifier.domains,
                current_shares,
                targets,
            )
            break
        state_df = _projected_gradient_step(
            state_df,
            (lookahead_shares - targets) / domain_sizes,
            step / (step + 3),
            config.max_rate,
        )
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            state_df = store.save("state", state_df)
    return store.finish(state_df.drop("ahead"))


def copies(seed: int = 0) -> Column:
    """Return each row's copy count by applying seeded, unbiased stochastic rounding to its ``rate``."""
    uniform_sample = (
        F.pmod(F.xxhash64(F.lit(seed), *DOCUMENT_KEY_COLUMNS), F.lit(_SAMPLING_BUCKETS))
        / _SAMPLING_BUCKETS
    )
    return F.floor(F.col("rate") + uniform_sample).cast("int")


def resample(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of ``documents``, unchanged, the number of times given by ``copies``."""
    copy_counts_df = (
        rates.select(packed_join_key(), copies(seed).alias("copies"))
        .groupBy("key")
        .agg(F.max("copies").alias("n"))
    )
    repeated_df = (
        pack_documents(documents)
        .join(copy_counts_df, "key")
        .select("document", F.explode(F.array_repeat(F.lit(0), "n")))
    )
    return repeated_df.select("document.*")


def compute_domain_totals(
    rates: DataFrame, domains: list[str], seed: int = 0
) -> DataFrame:
    """Return expected tokens per ``domain`` in the corpus, at the fitted rates, and in the sample for ``seed``."""
    exploded_df = rates.select(
        "*", F.posexplode("posteriors").alias("place", "posterior")
    )
    expected_tokens = F.col("n_tokens") * F.col("posterior")
    return exploded_df.groupBy(
        F.get(F.lit(domains).cast("array<string>"), "place").alias("domain")
    ).agg(
        *alias_columns(
            corpus_tokens=F.sum(expected_tokens),
            fitted_tokens=F.sum(expected_tokens * F.col("rate")),
            drawn_tokens=F.sum(expected_tokens * copies(seed)),
        )
    )


def _projected_gradient_step(
    state_df: DataFrame, residuals: np.ndarray, momentum: float, max_rate: float
) -> DataFrame:
    """Take a gradient step from the lookahead rate ``ahead``, clip to [0, ``max_rate``] and update the lookahead."""
    gradient = sum(
        F.col("posteriors")[index] * residual
        for index, residual in enumerate(residuals.tolist())
    )
    projected_rate = F.least(
        F.greatest(F.col("ahead") - gradient, F.lit(0.0)), F.lit(float(max_rate))
    )
    new_rate = F.col("stepped")
    updates = {
        "ahead": new_rate + momentum * (new_rate - F.col("rate")),
        "rate": new_rate,
    }
    return (
        state_df.withColumn("stepped", projected_rate)
        .withColumns(updates)
        .drop("stepped")
    )
