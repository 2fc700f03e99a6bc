from random import Random

import numpy as np

from haulhouse.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    hash_paragraphs,
)
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe
from tests.support.compare import rows

SCHEMA = "old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def reference_diff(old, new):
    old_hashes, new_hashes = (
        set(np.array(hash_paragraphs(text or ""), np.uint64).view(np.int64))
        for text in (old, new)
    )
    similarity = (
        len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
        if old_hashes | new_hashes
        else 1.0
    )
    return (
        sorted(old_hashes - new_hashes),
        sorted(new_hashes - old_hashes),
        round(similarity, 9),
    )


def test_compare_versions_recovers_exact_paragraph_diff(session):
    rng = Random(1)
    pairs = [
        tuple(make_paragraphs(rng.choices(range(size + 1), k=size)) for _ in "ab")
        for size in range(120)
    ]
    pairs += [
        (left, right) for _, left in EDGE_CASE_ROWS for _, right in EDGE_CASE_ROWS[:6]
    ]
    pairs += [(make_paragraphs(range(30_000)), make_paragraphs(range(20_000, 50_000)))]
    results = rows(
        make_dataframe(session, pairs, SCHEMA).select(
            "old", "new", compare_versions("old", "new")
        )
    )
    assert len(results) == len(pairs)
    for old, new, result in results:
        assert (
            result.removed,
            result.added,
            round(result.likeness, 9),
        ) == reference_diff(old, new)
    assert max(result.cells for *_, result in results) > 40_000


def test_stored_fingerprints_decode_small_edits_but_not_rewrites(session):
    long_text = make_paragraphs(range(20_000))
    pairs = [
        (long_text, long_text.replace("paragraph 777\n", "changed\n")),
        (long_text, make_paragraphs(range(100))),
        (None, " \n"),
    ]
    fingerprints = make_dataframe(session, pairs, SCHEMA).withColumns(
        {"one": fingerprint("old"), "other": fingerprint("new")}
    )
    results = dict(
        rows(fingerprints.select("new", compare_fingerprints("one", "other")))
    )
    assert results[pairs[0][1]][:2] == reference_diff(*pairs[0])[:2]
    assert results[pairs[1][1]] == (None, None, None)
    assert results[" \n"] == ([], [], 1.0)
    assert {len(value) for value, in rows(fingerprints, "one")} == {24 * DEFAULT_CELLS}


def test_fingerprint_ignores_order_and_whitespace_but_not_duplicates(session):
    pairs = [("a\nb", " b \r\n\r\na\n"), ("a\nb", "a\nb\na")]
    results = make_dataframe(session, pairs, SCHEMA).select(
        "new", fingerprint("old") == fingerprint("new")
    )
    assert dict(rows(results)) == {pairs[0][1]: True, pairs[1][1]: False}


def test_empty_input_returns_no_rows(session):
    assert (
        make_dataframe(session, [], SCHEMA)
        .select(compare_versions("old", "new"))
        .collect()
        == []
    )
