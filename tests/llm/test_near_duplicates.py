from random import Random

import numpy as np
import pytest

from haulhouse.llm.count_tree import CountTree, find_spanning_edges
from haulhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_dataframe,
    reference_components,
    prose,
    shingles_of,
    to_string_array,
)
from tests.support.compare import assert_same_rows


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return words


def make_edge_case_texts(seed):
    """Build near-duplicates around the threshold, a transitive chain with disjoint ends, and mostly boilerplate texts."""
    rng = Random(seed)
    original = prose(rng, 120)
    chain_words = prose(rng, 400)
    boilerplate = prose(rng, 70)
    texts = [apply_random_edits(original, rng, rng.randint(0, 9)) for _ in range(70)]
    texts += [chain_words[start : start + 60] for start in range(0, 340, 7)]
    texts += [boilerplate + prose(rng, rng.randint(3, 30)) for _ in range(40)]
    texts += [prose(rng, rng.randint(1, 7)) for _ in range(30)]
    return [" ".join(words) for words in texts]


def test_count_tree_finds_all_similar_sets_and_prunes_most_others():
    texts = make_edge_case_texts(1)
    shingle_sets = list(map(shingles_of, texts))
    tree = CountTree(*build_shingle_sets(to_string_array(texts), 5))
    n_candidates = 0
    for i, left in enumerate(shingle_sets):
        candidates = set(tree.candidates(i, 75))
        similar = {
            j
            for j, right in enumerate(shingle_sets)
            if 4 * len(left & right) >= 3 * len(left | right)
        }
        assert similar <= candidates
        n_candidates += len(candidates)
    assert n_candidates < 0.15 * len(shingle_sets) ** 2


def test_mutual_near_duplicates_need_one_candidate_lookup(monkeypatch):
    calls = []
    original_candidates = CountTree.candidates
    monkeypatch.setattr(
        CountTree,
        "candidates",
        lambda *args: calls.append(1) or original_candidates(*args),
    )
    shared_text = " ".join(prose(Random(2), 100))
    shingle_sets = build_shingle_sets(
        to_string_array([f"{shared_text} {i}" for i in range(400)]), 5
    )
    assert len(list(find_spanning_edges(*shingle_sets, np.arange(400), 75))) == 399
    assert len(calls) == 1


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_sets=6),
        SimilarityConfig(percent=50, tile_sets=20),
    ],
)
def test_groups_match_all_pairs_reference(session, similarity):
    # The first two pairs have Jaccard similarities of exactly 3/4 and 5/7.
    borderline_texts = [
        "a b c d e f g",
        "A B C D\tE F G H",
        "i j k l m n o p q",
        "i j k l m n o p q r s",
        "É a",
        "é A",
    ]
    texts = make_edge_case_texts(similarity.tile_sets) + borderline_texts
    documents = [
        *zip(Random(3).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (9007, ""),
    ]
    groups_df = find_near_duplicate_groups(
        make_dataframe(session, documents), similarity
    )
    assert_same_rows(
        groups_df.drop("text_hash", "is_first"),
        reference_components(documents, similarity.percent),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(session):
    text = " ".join(prose(Random(4), 80))
    expected_rows = [
        (3, text),
        (3, "another text"),
        (7, None),
        (8, ""),
        (None, "without an id"),
    ]
    documents_df = make_dataframe(
        session, [*expected_rows, *expected_rows, (5, f"{text} more"), (None, text)]
    )
    assert_same_rows(
        drop_near_duplicates(documents_df), make_dataframe(session, expected_rows)
    )


def test_empty_input_returns_no_rows(session):
    assert find_near_duplicate_groups(make_dataframe(session, [])).collect() == []
