import os
import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from haulhouse.llm import range_coder, tokenizer
from haulhouse.llm.token_files import read_token_files, write_token_files
from haulhouse.llm.tokenizer import Encoder
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, prose, to_string_array

TRICKY_PIECES = st.sampled_from(
    [*"aJΣİÉß's    \n\u030c\u0085\x1c1.,!$<한", "<|endoftext|>", "<|ENDOFTEXT|>", "'LL"]
)


def encoded_bits_per_token(token_ids, **options) -> float:
    encoded = b"".join(range_coder.encode(np.array(token_ids), **options))
    assert range_coder.decode(encoded).tolist() == list(token_ids)
    return 8 * len(encoded) / max(len(token_ids), 1)


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(
    st.lists(st.integers(0, 4) | st.integers(0, 200_000), max_size=300),
    st.integers(1, 150),
)
def test_arbitrary_token_ids_round_trip(token_ids, block_size):
    encoded_bits_per_token(token_ids, block_ids=block_size)


def test_max_size_block_round_trips_with_all_ids_or_one_outlier():
    block_size = range_coder.IDS_PER_BLOCK
    all_ids = np.random.default_rng(1).permutation(block_size) % (
        range_coder.MAX_ID + 1
    )
    token_ids = np.concatenate(
        [all_ids, np.full(block_size - 1, 5), [6], np.arange(1300)]
    )
    assert np.array_equal(
        range_coder.decode(b"".join(range_coder.encode(token_ids))), token_ids
    )
    with pytest.raises(ValueError, match="none of them above"):
        range_coder.encode(all_ids + 1)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(2)
    skewed = rng.choice(64, 60_000, p=[0.37, *[0.01] * 63])
    cyclic = np.tile(rng.permutation(61), 1000)
    # In 0 1 0 2 0 3 ..., predicting the token after a 0 requires the token before it (an order-2 context).
    interleaved = np.tile(
        np.stack([np.zeros(31, int), np.arange(1, 32)], axis=1).ravel(), 1000
    )
    assert encoded_bits_per_token(rng.integers(0, 64, 60_000)) > 6
    assert encoded_bits_per_token(skewed) < 5.2
    assert encoded_bits_per_token(cyclic) < 0.5
    assert encoded_bits_per_token(interleaved) < 0.5


def test_block_decodes_independently_and_corruption_is_detected():
    token_ids = np.random.default_rng(3).integers(0, 50, 100)
    block = range_coder.encode(token_ids, block_ids=40)[1]
    assert range_coder.decode(block).tolist() == token_ids[40:80].tolist()
    # Simulate corruption by flipping a bit or truncating the block at each offset after the first.
    for offset in range(1, len(block)):
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(range_coder.CorruptBlockError):
                range_coder.decode(corrupted)


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.text(max_size=20) | st.lists(TRICKY_PIECES).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizer, "_REMEMBERED_WORDS", 20)
        token_ids, counts = encoder.encode(to_string_array(texts))
    assert token_ids.tolist() == sum(map(plain_ids, texts), [])
    assert counts.tolist() == [len(plain_ids(text)) for text in texts]


def test_per_word_encoding_matches_reference_for_characters_before_punctuation(
    encoder, plain_ids
):
    text = " ".join(
        f"A{chr(code_point)}.'"
        for code_point in [*range(0xD800), *range(0xE000, 0x20000)]
    )
    assert encoder.encode(to_string_array([text]))[0].tolist() == plain_ids(text)


def test_vocabulary_with_whitespace_tokens_requires_full_text_encoding(session):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  spaces\nand a line"
    with pytest.raises(ValueError, match="white space"):
        Encoder(session, path, 50256, by_word=True)
    token_ids, _ = Encoder(session, path, 50256).encode(to_string_array([text]))
    assert token_ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        50256,
    ]


def test_token_files_contain_all_rows_in_doc_id_order(
    cluster_like, encoder, plain_ids, tmp_path
):
    rng = Random(4)
    input_rows = [
        (3 * i, " ".join(prose(rng, 30_000 if i == 7 else i))) for i in range(40)
    ] + EDGE_CASE_ROWS
    manifest_df = write_token_files(
        make_dataframe(cluster_like, input_rows), encoder, str(tmp_path), block_ids=256
    )
    assert manifest_df.count() > 1
    (tmp_path / "shard-000001-of-a-failed-task.tok").write_bytes(b"left over")

    actual_rows = sorted(
        read_token_files(cluster_like, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in actual_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in input_rows if doc_id is not None),
    ]
    assert sorted(f"{row.doc_id} {row.ids}" for row in actual_rows) == sorted(
        f"{i} {plain_ids(text)}" for i, text in input_rows
    )
    assert [row.start for row in actual_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in actual_rows])[:-1],
    ]
    assert all(
        (row.n_tokens, row.ids_crc32)
        == (len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in actual_rows
    )


def test_overwriting_corpus_or_reading_truncated_file_raises(
    session, encoder, tmp_path
):
    documents_df = make_dataframe(session, [(1, "some text")])
    write_token_files(documents_df, encoder, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents_df, encoder, str(tmp_path))
    next(tmp_path.glob("*.tok")).write_bytes(b"")
    with pytest.raises(PythonException, match="manifest lists"):
        read_token_files(session, str(tmp_path)).collect()


def test_empty_input_writes_empty_corpus(session, encoder, tmp_path):
    write_token_files(make_dataframe(session, []), encoder, str(tmp_path))
    assert read_token_files(session, str(tmp_path)).collect() == []
