"""Synthetic corpora and pure-Python reference implementations of the operators."""

import re
from collections import defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka ki ku ta ti mo no sa shi".split(),
    "bb": "der sch ung ein ich ber lü ßa".split(),
}

# Null and duplicate IDs, duplicate rows, and texts that are null, empty or contain unusual characters.
EDGE_CASE_ROWS = [
    (-5, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (9003, "12 34 !!"),
    (9004, "İstanbul K ΟΔΟΣ é  x y \x00 \x1f 😀 <|endoftext|> it's"),
    (9005, "one id, two texts"),
    (9005, "two texts, one id"),
    (9006, "the very same row"),
    (9006, "the very same row"),
    (None, "a text without an id"),
    (None, None),
    (2**62 + 1, "x" * 5000),
]


def prose(rng: Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_dataframe(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = spark.createDataFrame(rows, schema).repartition(3)
    colliding_columns = "key document text_hash place node rate copies n score n_tokens spans size digest leaks".split()
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in colliding_columns), "1 AS `dotted.name`"
    )


def read_parquet_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles_of(text: str | None, size: int = 5) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_components(rows: list[tuple], threshold_percent: int = 75) -> list[tuple]:
    """Return each row's ID, shingle count and the smallest ID in its connected component.

    All pairs that share a shingle are compared, and connected if their Jaccard similarity meets the threshold.
    """
    shingle_sets = [shingles_of(text) for _, text in rows]
    inverted_index = defaultdict(list)
    parents = list(range(len(rows)))

    def find_root(row: int) -> int:
        while parents[row] != row:
            row = parents[row]
        return row

    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    for left, right in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        if 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            parents[find_root(left)] = find_root(right)
    ids_by_root = defaultdict(list)
    for row, (doc_id, _) in enumerate(rows):
        ids_by_root[find_root(row)] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingle_sets[row]), min(ids_by_root[find_root(row)], default=None))
        for row, (doc_id, _) in enumerate(rows)
    ]


def reference_substring_dedup(rows: list[tuple], window: int = 13) -> list[tuple]:
    """Return each row's ID, word count, removed word count and deduplicated text, using an index of all windows."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(tuple(words[start : start + window]), doc_id)
    results = []
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min_id_by_window[tuple(words[start : start + window])] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results
