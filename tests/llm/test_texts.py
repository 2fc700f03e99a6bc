import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm.arrays import BitVector, merge_intervals, chunk_by_size
from haulhouse.llm.texts import Characters, Words
from tests.llm.support import lower_ascii, to_string_array, split_words

TEXTS = st.lists(
    st.text("aAbZ9 \t\n\x0b\x00\x1f.éİ😀 ", max_size=30), min_size=1, max_size=5
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(to_string_array(["skipped", *texts])[1:], True)
    expected = [split_words(lower_ascii(text)) for text in texts]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert strings == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@hypothesis_settings
@given(TEXTS)
def test_characters_are_normalized_and_map_to_source_offsets(texts):
    characters = Characters(to_string_array(texts))
    for text, start, end in zip(texts, characters.offsets, characters.offsets[1:]):
        words = "".join(
            char.lower()[0] if char.isalpha() else " " for char in text
        ).split()
        normalized = "".join(map(chr, characters.codes[start:end]))
        assert normalized == " " + "".join(f"{word} " for word in words)
        letter_offsets = start + np.flatnonzero([char != " " for char in normalized])
        assert characters.origins(letter_offsets).tolist() == [
            offset for offset, char in enumerate(text) if char.isalpha()
        ]


@hypothesis_settings
@given(st.lists(st.booleans(), max_size=200))
def test_rank_counts_set_bits_before_each_position(bits):
    assert BitVector(np.array(bits, bool)).rank(np.arange(len(bits) + 1)).tolist() == [
        0,
        *np.cumsum(bits),
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 60))
def test_chunks_cover_all_items_and_exceed_limit_only_by_last_item(sizes, limit):
    chunks = [
        sizes[chunk_slice] for chunk_slice in chunk_by_size(np.array(sizes, int), limit)
    ]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) <= limit for chunk in chunks)


def test_intervals_merge_within_their_group_only():
    groups, starts, ends = np.array(
        [(7, 5, 9), (7, 0, 5), (2, 0, 30), (7, 10, 12), (2, 3, 4), (9, 0, 1)]
    ).T
    first_indices, merged_ends = merge_intervals(groups, starts, ends)
    assert list(zip(groups[first_indices], starts[first_indices], merged_ends)) == [
        (2, 0, 30),
        (7, 0, 9),
        (7, 10, 12),
        (9, 0, 1),
    ]
