"""A lightweight classifier that predicts a text's probability for each domain in a labelled table.

Features are binary: the presence of words and word prefixes, hashed into a fixed-size vector, and whether shape
statistics (length, repetition, byte class ratios) exceed each of a series of thresholds.
No words are filtered out. Prefixes act as stems and pool evidence across inflected forms, which is essential for
languages with few labels.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName
from haulhouse.llm.arrays import (
    BitVector,
    deduplicate_segments,
    from_list_array,
    counts_to_segment_ids,
    find_runs,
    splitmix64,
    to_list_array,
)
from haulhouse.llm.documents import sanitize_text
from haulhouse.llm.storage import settle
from haulhouse.llm.tasks import Columns, make_text_udf
from haulhouse.llm.texts import SPACE, Characters, Words, utf8_bytes

MAX_DOMAINS = 64

_THRESHOLDS = 2.0 ** (-np.arange(1, 25) / 2)
_BYTE_CLASSES = [
    chars.encode()
    for chars in (string.ascii_uppercase, string.digits, string.punctuation, " ", "\n")
]
_BYTE_CLASS_MASKS = bytes(
    sum(1 << bit for bit, chars in enumerate(_BYTE_CLASSES) if byte in chars)
    for byte in range(256)
)
_HASH_BITS = 20
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
_PREFIX_LENGTHS = range(3, 9)
_PAIR_BATCH_SIZE = 1 << 16
_MAX_ITERATIONS = 200
# About one word in 100,000 reaches this log-likelihood ratio by chance.
_G_TEST_THRESHOLD = 11.0
# Words below the threshold are so numerous that they would cause overfitting at full weight.
_WEAK_WEIGHT = 0.1
# Threshold features of the same statistic are highly correlated, so each is weighted less than a word.
_RUNG_WEIGHT = 0.3


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression model. The word and shape weight matrices have one row per entry in ``domains``."""

    domains: list[str]
    word_weights: np.ndarray
    shape_weights: np.ndarray

    def posteriors(self, text: ColumnOrName = "text") -> Column:
        """Return the probability of each of ``domains``, in order, or an empty array if the model has no domains."""

        def predict_batch(texts: pa.Array) -> Columns:
            rows, buckets, shape_features = _extract_features(texts)
            probs = _softmax(
                _sparse_matmul(self.word_weights, buckets, rows, len(texts))
                + self.shape_weights @ shape_features.T
            )
            return {
                "posteriors": to_list_array(
                    probs.T.ravel(), np.full(len(texts), len(self.domains))
                )
            }

        return make_text_udf(predict_batch, "posteriors array<double>")(
            sanitize_text(text)
        )["posteriors"]


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 4000
) -> DomainClassifier:
    """Train a classifier on up to ``max_examples`` (``doc_id``, ``domain``) pairs from ``labels``, sampled by hash.

    Labels are deduplicated, and those with a null ID, a null domain or no matching document are ignored. A document
    with multiple domains yields one example per domain. If multiple texts share an ID, the first in sort order is used.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    valid_labels = (
        labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id", "domain")).limit(
        max_examples
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = settle(
        labelled.groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
    )

    features = make_text_udf(_featurize_batch, "slots array<int>, shape array<float>")(
        "text"
    ).alias("features")
    featurized = examples.select("doc_id", "domain", features).select(
        "doc_id", "domain", "features.*"
    )
    return _fit(
        featurized.toArrow().sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    )


def _featurize_batch(texts: pa.Array) -> Columns:
    rows, buckets, shape_features = _extract_features(texts)
    return {
        "slots": to_list_array(
            buckets.astype(np.int32), np.bincount(rows, minlength=len(texts))
        ),
        "shape": to_list_array(
            shape_features.ravel(), np.full(len(texts), shape_features.shape[1])
        ),
    }


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, hash bucket) pairs as two arrays, plus one row of shape features per text."""
    words = Words(texts, lower_ascii=True)
    hashes, n_distinct = deduplicate_segments(words.hashes(), words.counts)
    terms = [(counts_to_segment_ids(n_distinct), hashes), *_hash_word_prefixes(texts)]
    pairs = np.concatenate(
        [
            rows << _HASH_BITS | (term_hashes >> 64 - _HASH_BITS).view(np.int64)
            for rows, term_hashes in terms
        ]
    )
    pairs.sort()
    pairs = pairs[find_runs(pairs)[0]]

    data, offsets = utf8_bytes(texts)
    class_masks = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_MASKS), np.uint8)
    counts = [
        np.diff(BitVector(class_masks & (1 << bit)).rank(offsets))
        for bit in range(len(_BYTE_CLASSES))
    ]
    distinct_ratio = n_distinct / np.maximum(words.counts, 1)
    shape_features = np.stack(
        [
            *(counts / np.diff(offsets)),
            distinct_ratio,
            1 - distinct_ratio,
            1 / (1 + words.counts),
        ],
        axis=1,
    )
    above_threshold = (shape_features[:, :, None] > _THRESHOLDS).reshape(len(texts), -1)
    shape_features = np.hstack(
        [np.ones((len(texts), 1)), above_threshold * _RUNG_WEIGHT], dtype=np.float32
    )
    return pairs >> _HASH_BITS, pairs & _NUM_HASH_BUCKETS - 1, shape_features


def _hash_word_prefixes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and word prefix hashes for each prefix length. A word includes its trailing space."""
    characters = Characters(texts, digits=True)
    in_word = characters.codes != SPACE
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    rows = counts_to_segment_ids(np.diff(np.searchsorted(starts, characters.offsets)))
    hashes = np.zeros(len(starts), np.uint64)
    for length in range(1, _PREFIX_LENGTHS.stop):
        codes = characters.codes[length - 1 :].take(starts)
        hashes = splitmix64(hashes + codes)
        if length in _PREFIX_LENGTHS:
            yield rows, hashes
        remaining = np.flatnonzero(codes != SPACE)
        starts = starts.take(remaining)
        rows = rows.take(remaining)
        hashes = hashes.take(remaining)


def _fit(examples: pa.Table, l2_penalty: float = 0.3) -> DomainClassifier:
    """Minimize the L2-regularized log loss. Only active buckets are optimized, so memory scales with the training set."""
    domains, labels = np.unique(
        np.array(examples["domain"].to_pylist(), object), return_inverse=True
    )
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")
    one_hot = np.arange(len(domains))[:, None] == labels
    n_shape = _extract_features(pa.array([""]))[2].shape[1]
    shape_features = (
        from_list_array(examples["shape"])[0].reshape(-1, n_shape).astype(np.float64)
    )
    buckets, counts = from_list_array(examples["slots"])
    is_active = np.zeros(_NUM_HASH_BUCKETS, bool)
    is_active[buckets] = True
    active_buckets = np.flatnonzero(is_active)
    columns = (np.cumsum(is_active, dtype=np.int32) - 1)[buckets]
    rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    scales = _compute_feature_scales(
        _sparse_matmul(one_hot, rows, columns, len(active_buckets)),
        one_hot.sum(axis=1, keepdims=True),
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        word_logits = _sparse_matmul(
            weights[:, n_shape:] * scales, columns, rows, len(labels)
        )
        probs = _softmax(word_logits + weights[:, :n_shape] @ shape_features.T)
        errors = probs - one_hot
        gradient = l2_penalty * weights
        gradient[:, :n_shape] += errors @ shape_features
        gradient[:, n_shape:] += (
            _sparse_matmul(errors, rows, columns, len(active_buckets)) * scales
        )
        loss = -np.log(np.maximum(probs[one_hot], np.finfo(float).tiny)).sum()
        return (
            loss + l2_penalty / 2 * np.square(weights).sum(dtype=np.float64),
            gradient,
        )

    weights = _minimize(
        loss_and_gradient,
        np.zeros((len(domains), n_shape + len(active_buckets)), np.float32),
    )
    word_weights = np.zeros((len(domains), _NUM_HASH_BUCKETS), np.float32)
    word_weights[:, active_buckets] = weights[:, n_shape:] * scales
    return DomainClassifier(
        domains.tolist(), word_weights, weights[:, :n_shape].astype(np.float64)
    )


def _compute_feature_scales(
    doc_freqs: np.ndarray, domain_sizes: np.ndarray
) -> np.ndarray:
    """Compute each hash bucket's feature scale from per-domain document frequencies and example counts.

    A bucket that passes the G-test is scaled by how much more frequent it is in one domain than in the others.
    """
    total = doc_freqs.sum(axis=0)
    log_likelihood_ratio = (
        doc_freqs
        * np.log(np.maximum(doc_freqs, 1) * domain_sizes.sum() / (total * domain_sizes))
    ).sum(axis=0)
    domain_rate = (doc_freqs + 0.5) / (domain_sizes + 1)
    other_rate = (total - doc_freqs + 0.5) / (domain_sizes.sum() - domain_sizes + 1)
    scales = (np.log(domain_rate / other_rate) / 2).max(axis=0, initial=_WEAK_WEIGHT)
    return np.where(log_likelihood_ratio >= _G_TEST_THRESHOLD, scales, _WEAK_WEIGHT)


def _sparse_matmul(
    values: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_targets: int
) -> np.ndarray:
    """Multiply ``values`` by the sparse binary matrix with ones at the (``sources``, ``targets``) coordinates."""
    sums = np.zeros((len(values), n_targets))
    for start in range(0, len(sources), _PAIR_BATCH_SIZE):
        batch_sources, batch_targets = (
            indices[start : start + _PAIR_BATCH_SIZE].astype(np.intp)
            for indices in (sources, targets)
        )
        for row, totals in zip(values, sums):
            np.add.at(
                totals,
                batch_targets,
                row.take(batch_sources).astype(np.float64, copy=False),
            )
    return sums


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=0)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Run L-BFGS on a strictly convex ``objective`` returning (value, gradient), until max |gradient| <= ``tolerance``."""
    value, gradient = objective(point)
    history = deque(maxlen=5)
    for _ in range(_MAX_ITERATIONS):
        if abs(gradient).max(initial=0) <= tolerance:
            break
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * np.vdot(
            gradient, step
        ):
            step /= 2
        if trial[0] >= value:
            break
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS step using the two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    step, alphas = -gradient, []
    for past_step, grad_diff in reversed(history):
        alphas.append(np.vdot(past_step, step) / np.vdot(past_step, grad_diff))
        step -= alphas[-1] * grad_diff
    past_step, grad_diff = history[-1]
    step *= np.vdot(past_step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for past_step, grad_diff in history:
        step += (
            alphas.pop() - np.vdot(grad_diff, step) / np.vdot(past_step, grad_diff)
        ) * past_step
    return step
