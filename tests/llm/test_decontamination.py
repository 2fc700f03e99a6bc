from random import Random

import numpy as np
import pyarrow as pa
import pytest

from haulhouse.llm import alignment
from haulhouse.llm.alignment import QGramIndex, MatchTolerance
from haulhouse.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, prose, to_string_array
from tests.support.compare import assert_same_rows, rows

ITEM_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(probe, text):
    """Return the minimum edit distance between the probe and any substring of the text, using the full DP table."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, char in enumerate(probe, 1):
        costs = np.append(row, np.minimum(costs[:-1] + (chars != char), costs[1:] + 1))
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def has_fuzzy_match(item, text, tolerance):
    size = min(len(item), tolerance.probe_chars)
    starts = {*range(0, len(item) - size, tolerance.stride), len(item) - size}
    max_edits = min(int(tolerance.edit_share * size + 1e-9), size // tolerance.q - 1)
    probes = [
        item[start : start + size] for start in starts if size >= tolerance.min_chars
    ]
    return any(
        min_substring_edit_distance(probe, f" {text} ") <= max_edits for probe in probes
    )


def add_typos(text, rng, n_edits):
    """Apply random character deletions, substitutions and insertions."""
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", "y" + text[position]])
            + text[position + 1 :]
        )
    return text


@pytest.mark.parametrize(
    "tolerance",
    [MatchTolerance(), MatchTolerance(probe_chars=30, stride=7, edit_share=0.15, q=4)],
    ids=str,
)
def test_qgram_search_matches_full_alignment(tolerance, monkeypatch):
    monkeypatch.setattr(alignment, "_HITS_AT_ONCE", 500)
    rng = Random(1)
    items = ["".join(prose(rng, 60))[:size] for size in (10, 24, 41, 80, 81, 133)] + [
        "ab" * 45
    ]
    texts = []
    for _ in range(150):
        excerpt = add_typos(rng.choice(items), rng, rng.randint(0, 9))[
            rng.choice([0, 0, 3, 30]) :
        ]
        texts.append(
            "".join(
                [
                    *prose(rng, rng.randint(0, 3)),
                    excerpt,
                    *prose(rng, rng.randint(0, 3)),
                ]
            )
        )

    index = QGramIndex(pa.array(range(len(items))), to_string_array(items), tolerance)
    actual = index.search(to_string_array(texts)).to_pylist()
    expected = [
        {
            item_id
            for item_id, item in enumerate(items)
            if has_fuzzy_match(item, text, tolerance)
        }
        for text in texts
    ]
    assert [{leak["item_id"] for leak in leaks} for leaks in actual] == expected
    assert 30 < sum(map(bool, expected)) < 130


def test_matches_do_not_span_document_boundaries():
    item = "".join(prose(Random(2), 40))[:80]
    index = QGramIndex(pa.array([1]), to_string_array([item]), MatchTolerance())
    assert index.search(to_string_array([item[:40], item[40:]])).to_pylist() == [[], []]


@pytest.mark.parametrize("word_chars", [2, 4, 12])
def test_detects_13_word_overlap_at_any_offset(word_chars):
    rng = Random(4)
    items = [[word[:word_chars] for word in prose(rng, 45)] for _ in range(4)]
    index = QGramIndex(
        pa.array(range(4)),
        to_string_array([" ".join(item) for item in items]),
        MatchTolerance(),
    )

    def find_item_ids(passages):
        texts = [
            " ".join([*prose(rng, 9, "bb"), *words, *prose(rng, 9, "bb")])
            for words in passages
        ]
        return [
            {leak["item_id"] for leak in leaks}
            for leaks in index.search(to_string_array(texts)).to_pylist()
        ]

    for item_id, item in enumerate(items):
        assert (
            find_item_ids(item[start : start + 13] for start in range(33))
            == [{item_id}] * 33
        )
        assert not any(find_item_ids(item[start : start + 6] for start in range(40)))
    assert not any(find_item_ids(prose(rng, 200) for _ in range(50)))


def test_locates_leaks_ignoring_case_and_punctuation(session):
    rng = Random(3)
    item_a, item_b, long_text = (
        " ".join(prose(rng, n_words)) for n_words in (40, 30, 150_000)
    )
    reformatted = item_a.upper().replace(" ", ",  ")
    contaminated = [
        (1, f"¡Hola! {reformatted}?"),
        (2, f"{long_text} {item_b}"),
        (9005, f"{item_a} or so {item_a}"),
        (None, item_b),
    ]
    documents = make_dataframe(
        session, contaminated + contaminated[:1] + EDGE_CASE_ROWS
    )
    benchmark = make_dataframe(
        session,
        [
            (10, item_a),
            (10, item_a),
            (None, item_b),
            (12, None),
            (13, ""),
            (14, "the very"),
        ],
        ITEM_SCHEMA,
    )

    expected = {
        1: [(10, 7, 7 + len(reformatted))],
        2: [(None, len(long_text) + 1, len(long_text) + 1 + len(item_b))],
        9005: [(10, 0, len(item_a)), (10, len(item_a) + 7, 2 * len(item_a) + 7)],
        None: [(None, 0, len(item_b))],
    }
    assert (
        dict(rows(find_leaks(documents, benchmark, block_chars=200), "doc_id", "leaks"))
        == expected
    )
    assert_same_rows(
        build_contamination_report(documents, benchmark).drop("leaks"),
        [
            (1, True),
            *((doc_id, True) for doc_id in expected),
            *((doc_id, False) for doc_id, _ in EDGE_CASE_ROWS),
        ],
    )
    assert_same_rows(
        drop_contaminated(documents, benchmark), make_dataframe(session, EDGE_CASE_ROWS)
    )


def test_empty_benchmark_drops_no_documents(session):
    assert drop_contaminated(
        make_dataframe(session, EDGE_CASE_ROWS),
        make_dataframe(session, [], ITEM_SCHEMA),
    ).count() == len(EDGE_CASE_ROWS)
