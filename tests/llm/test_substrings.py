from random import Random

import numpy as np
import pytest

from haulhouse.llm.fm_index import FmIndex, WaveletTree
from haulhouse.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_dataframe,
    reference_substring_dedup,
    prose,
)
from tests.support.compare import assert_same_rows, rows


def to_dense_ranks(values):
    return np.unique(values, return_inverse=True)[1]


def test_wavelet_tree_computes_ranks_and_counts_with_near_entropy_size():
    rng = np.random.default_rng(1)
    sequence = to_dense_ranks(rng.zipf(1.5, 5000))
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    bounds = np.sort(rng.integers(0, 5001, (2, 300)), axis=0)
    sorted_bounds, smaller_counts = tree.descend(symbols, bounds)
    for symbol, (start, end), interval, count in zip(
        symbols, bounds.T, sorted_bounds.T, smaller_counts
    ):
        assert interval.tolist() == [
            (sequence < symbol).sum() + (sequence[:bound] == symbol).sum()
            for bound in (start, end)
        ]
        assert count == (sequence[start:end] < symbol).sum()
    probabilities = np.bincount(sequence) / len(sequence)
    assert (
        tree.n_bits / len(sequence)
        < 1 - (probabilities * np.log2(probabilities)).sum()
        < np.log2(len(probabilities))
    )


def test_matching_statistics_equal_brute_force_search_of_earlier_texts():
    rng = Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) + " " for _ in range(25)]
    symbols = to_dense_ranks(list("".join(texts)))
    doc_ids = np.repeat(np.arange(25), list(map(len, texts)))
    max_lengths = np.minimum(
        np.concatenate([np.arange(len(text)) for text in texts]), 8
    )
    ends = np.flatnonzero(max_lengths)
    match_lengths = FmIndex(symbols, doc_ids, depth=8).matching_statistics(
        symbols, ends, max_lengths[ends], doc_ids[ends]
    )
    for end, length in zip(ends, match_lengths):
        earlier_text = "".join(texts[: doc_ids[end]])
        assert length == max(
            size
            for size in range(max_lengths[end] + 1)
            if "".join(texts)[end - size : end] in earlier_text
        )


@pytest.mark.parametrize(
    "options", [{}, {"anchor_copies": 3, "shard_words": 2000}, {"window": 3}], ids=str
)
def test_substring_deduplication_matches_reference(session, options):
    rng = Random(3)
    passages = [prose(rng, 60) for _ in range(6)] + [["again", "and"] * 30]
    texts = [" ".join(prose(rng, 3000))]
    for _ in range(70):
        excerpts = [
            rng.choice(passages)[rng.randint(0, 30) : rng.randint(20, 60)]
            for _ in range(3)
        ]
        texts.append(
            "\n".join(
                "  ".join(excerpt + prose(rng, rng.randint(0, 9)))
                for excerpt in excerpts
            )
        )
    texts += [
        texts[0],
        texts[0].replace(" ka ", " Ka "),
        " ".join(passages[0][:13]),
        " ".join(passages[0][:12]),
    ]
    doc_ids = rng.sample(range(-20, 500), len(texts))
    same_id_text = " ".join(prose(rng, 20))
    documents = [
        *zip(doc_ids, texts),
        *EDGE_CASE_ROWS,
        (None, texts[1]),
        (600, same_id_text),
        (600, same_id_text),
        (600, f"{same_id_text} {same_id_text}"),
    ]

    deduplicated_df = remove_repeated_passages(
        make_dataframe(session, documents), **options
    )
    assert_same_rows(
        deduplicated_df.drop("spans"),
        reference_substring_dedup(documents, options.get("window", 13)),
    )


def test_spans_contain_offsets_of_removed_words(session):
    shared_text = " ".join(prose(Random(4), 15))
    deduplicated_df = remove_repeated_passages(
        make_dataframe(
            session, [(2, f"new {shared_text} and {shared_text}"), (1, shared_text)]
        )
    )
    assert sorted(rows(deduplicated_df, "doc_id", "spans", "text")) == [
        (1, [], shared_text),
        (2, [(1, 16), (17, 32)], "new and"),
    ]


def test_empty_input_returns_no_rows(session):
    assert remove_repeated_passages(make_dataframe(session, [])).collect() == []
