"""Compute corpus token totals for any context limit from a single exact histogram of document lengths.

Texts are tokenized once. The histogram has one row per distinct length, so a corpus of n tokens produces fewer
than sqrt(2n) rows. All other statistics are derived from its suffix sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns
from haulhouse.llm.tokenizer import Encoder
from haulhouse.operators.scan import after, before, overall, with_window_aggregates


def length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, which includes the end-of-document token.

    The other columns are:

    - ``documents``: the number of documents of exactly this length;
    - ``documents_at_least``, ``tokens_at_least``: the count and token total of documents of this length or longer;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to this length;
    - ``next_shorter``: the next smaller length in the histogram, or 0 if there is none;
    - ``total_documents``, ``total_tokens``: corpus totals, repeated on every row.

    Only ``text`` is read, so rows are not deduplicated. A null or empty text has length 1.
    """
    lengths = documents.select(encoder.count("text").alias("n_tokens"))
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    bin_tokens = F.col("n_tokens") * F.col("documents")
    cumulative = with_window_aggregates(
        histogram,
        [],
        ["n_tokens"],
        longer_documents=after(F.sum, "documents"),
        longer_tokens=after(F.sum, bin_tokens),
        next_shorter=before(F.max, "n_tokens"),
        total_documents=overall(F.sum, "documents"),
        total_tokens=overall(F.sum, bin_tokens),
    )
    excess_tokens = F.col("longer_tokens") - F.col("n_tokens") * F.col(
        "longer_documents"
    )
    return cumulative.select(
        "n_tokens",
        "documents",
        *alias_columns(
            documents_at_least=F.col("longer_documents") + F.col("documents"),
            tokens_at_least=F.col("longer_tokens") + bin_tokens,
            truncated_tokens=F.col("total_tokens") - excess_tokens,
            next_shorter=F.coalesce("next_shorter", F.lit(0)),
        ),
        "total_documents",
        "total_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_documents``, ``kept_tokens`` and ``lost_tokens`` for each non-negative context ``limit``."""
    limit = F.col("limit")
    exploded = histogram.withColumn(
        "limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
    )
    # Use the row with the smallest length above the limit, or the maximum length if nothing is truncated.
    is_truncated = limit < F.col("n_tokens")
    is_longest = F.col("documents") == F.col("documents_at_least")
    lost_tokens = F.when(
        is_truncated, F.col("tokens_at_least") - limit * F.col("documents_at_least")
    ).otherwise(0)
    return exploded.filter(
        (limit >= F.col("next_shorter")) & (is_truncated | is_longest)
    ).select(
        "limit",
        *alias_columns(
            truncated_documents=F.when(
                is_truncated, F.col("documents_at_least")
            ).otherwise(0),
            kept_tokens=F.col("total_tokens") - lost_tokens,
            lost_tokens=lost_tokens,
        ),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of document length (``n_tokens``) for each probability (``share``) in [0, 1]."""
    exploded = histogram.withColumn(
        "share",
        F.explode(F.lit(sorted(set(map(float, probabilities)))).cast("array<double>")),
    )
    rank = F.greatest(
        F.ceil(F.col("share").cast("decimal(13,12)") * F.col("total_documents")),
        F.lit(1),
    )
    shorter_documents = F.col("total_documents") - F.col("documents_at_least")
    return exploded.filter(
        (rank - shorter_documents).between(1, F.col("documents"))
    ).select("share", "n_tokens")


def with_summary(
    histogram: DataFrame, percentiles: Sequence[int], limits: Sequence[int]
) -> DataFrame:
    """Add length quantiles and truncation totals to the histogram as constant columns.

    Each percentile adds a length column such as ``p50_tokens``. Each limit adds three columns, such as
    ``truncated_documents_512``, ``kept_tokens_512`` and ``lost_tokens_512``.
    """
    probs = {f"p{percentile}_tokens": percentile / 100 for percentile in percentiles}
    quantile_aggs = (
        F.max(F.when(F.col("share") == p, F.col("n_tokens"))).alias(name)
        for name, p in probs.items()
    )
    truncation_aggs = (
        F.max(F.when(F.col("limit") == limit, F.col(name))).alias(f"{name}_{limit}")
        for limit in sorted(set(limits))
        for name in ("truncated_documents", "kept_tokens", "lost_tokens")
    )
    quantiles = length_quantiles(histogram, list(probs.values())).agg(
        F.count("*").alias("_rows"), *quantile_aggs
    )
    truncation_totals = truncated_totals(histogram, limits).agg(
        F.count("*").alias("_rows"), *truncation_aggs
    )
    return (
        histogram.crossJoin(F.broadcast(quantiles))
        .crossJoin(F.broadcast(truncation_totals))
        .drop("_rows")
    )
