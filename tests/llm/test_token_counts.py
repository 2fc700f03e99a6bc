import math
from fractions import Fraction
from random import Random

from haulhouse.llm.queries import token_length_histogram
from haulhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_summary,
)
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, prose, read_parquet_rows
from tests.support.compare import assert_same_rows


def test_histogram_statistics_match_per_document_lengths(
    cluster_like, encoder, plain_ids
):
    rng = Random(1)
    rows = [
        (doc_id, " ".join(prose(rng, rng.randint(0, 12)))) for doc_id in range(88)
    ] + EDGE_CASE_ROWS
    lengths = sorted(len(plain_ids(text)) for _, text in rows)
    histogram_df = length_histogram(make_dataframe(cluster_like, rows), encoder)

    def count_kept_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def lengths_at_least(min_length):
        return [length for length in lengths if length >= min_length]

    assert_same_rows(
        histogram_df.drop("next_shorter"),
        [
            (
                n,
                lengths.count(n),
                len(lengths_at_least(n)),
                sum(lengths_at_least(n)),
                count_kept_tokens(n),
                100,
                sum(lengths),
            )
            for n in set(lengths)
        ],
    )
    limits = [*range(40), lengths[-1] - 1, lengths[-1], 10**12]
    expected_totals = [
        (
            limit,
            len(lengths_at_least(limit + 1)),
            count_kept_tokens(limit),
            sum(lengths) - count_kept_tokens(limit),
        )
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram_df, limits), expected_totals)
    expected_quantiles = [
        (n / 100, lengths[max(math.ceil(Fraction(n, 100) * len(lengths)), 1) - 1])
        for n in range(101)
    ]
    assert_same_rows(
        length_quantiles(histogram_df, [n / 100 for n in range(101)]),
        expected_quantiles,
    )


def test_query_returns_quantiles_and_totals_at_default_limits(
    session, sample_dir, plain_ids
):
    lengths = sorted(
        len(plain_ids(text))
        for text, in read_parquet_rows(sample_dir, "documents", "text")
    )
    expected = {
        f"p{n}_tokens": lengths[math.ceil(Fraction(n, 100) * len(lengths)) - 1]
        for n in (25, 50, 90, 99)
    }
    for limit in (512, 2048, 32768):
        expected[f"truncated_documents_{limit}"] = sum(
            length > limit for length in lengths
        )
        expected[f"kept_tokens_{limit}"] = sum(min(length, limit) for length in lengths)
        expected[f"lost_tokens_{limit}"] = sum(
            max(length - limit, 0) for length in lengths
        )
    assert_same_rows(
        token_length_histogram(session, sample_dir).select(
            "n_tokens", "documents", *expected
        ),
        [
            (length, lengths.count(length), *expected.values())
            for length in set(lengths)
        ],
    )


def test_empty_input_returns_no_rows(session, encoder):
    histogram_df = length_histogram(make_dataframe(session, []), encoder)
    assert (
        truncated_totals(histogram_df, [8]).collect()
        == length_quantiles(histogram_df, [1]).collect()
        == []
    )
    assert histogram_df.isEmpty()
    assert with_summary(histogram_df, [50], [8]).isEmpty()
