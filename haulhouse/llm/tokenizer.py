"""Encode texts with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from haulhouse.functions import ColumnOrName
from haulhouse.llm.arrays import (
    from_list_array,
    counts_to_offsets,
    chunk_by_size,
    segment_sums,
    to_list_array,
    to_string_array,
)
from haulhouse.llm.documents import sanitize_text
from haulhouse.llm.tasks import make_text_udf
from haulhouse.llm.texts import Words

# Larger slices have a lower ratio of distinct words, which makes deduplication more effective.
SLICE_BYTES = 12 << 20
_TOKENIZER_CALL_BYTES = 1 << 15
_WORDS_PER_LINE = 128
_REMEMBERED_WORDS = 2_000_000
_PROBE_TEXT = "It's a Test,\nof  12\tWORDS . Or not?!"


class Encoder:
    """Encodes each text as token ids, without special tokens, and appends the end-of-document token ``end_id``.

    The tokenizer file at ``path`` is read on the driver and broadcast. ``by_word`` requires a tokenizer that is
    case-insensitive, discards whitespace and encodes the letters of each word independently. Each worker then
    encodes every distinct word only once, which produces the same token ids several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        if by_word and not _get_tokenizer(tokenizer_json).works_by_word():
            raise ValueError(
                f"{path} encodes case or white space, so it cannot be applied word by word."
            )
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._end_id = end_id
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encodings, piece_indices, piece_counts = self._pieces(texts)
        token_ids, piece_lengths = from_list_array(encodings.take(piece_indices))
        token_counts = segment_sums(piece_lengths, piece_counts)
        return (
            np.insert(token_ids, counts_to_offsets(token_counts)[1:], self._end_id),
            token_counts + 1,
        )

    def count(self, text: ColumnOrName = "text") -> Column:
        """Return the token count of ``text``, including the end-of-document token. A null text counts as 1."""

        def count_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
            encodings, piece_indices, piece_counts = self._pieces(texts)
            return {
                "ids": segment_sums(
                    encodings.value_lengths().to_numpy().take(piece_indices),
                    piece_counts,
                )
                + 1
            }

        return make_text_udf(count_tokens, "ids long", SLICE_BYTES)(
            sanitize_text(text)
        )["ids"]

    def _pieces(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the encoded pieces, the piece indices that reconstruct the texts, and the piece count per text.

        A piece is a word in ``by_word`` mode and a whole text otherwise.
        """
        tokenizer = _get_tokenizer(self._definition.value)
        if not self._by_word:
            return (
                tokenizer.encode(texts),
                np.arange(len(texts)),
                np.ones(len(texts), np.int64),
            )
        words, word_counts = [], []
        for chunk in chunk_by_size(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES // 32
        ):
            chunk_words = Words(texts[chunk])
            words.append(chunk_words.strings())
            word_counts.append(chunk_words.counts)
        dict_array = pa.concat_arrays(words).dictionary_encode()
        return (
            tokenizer.encode_words(dict_array.dictionary),
            dict_array.indices.to_numpy(),
            np.concatenate(word_counts),
        )


class _CachingTokenizer:
    """A per-worker tokenizer with a bounded cache of word encodings."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._is_ending = np.zeros(max(vocab.values()) + 1, bool)
        self._is_ending[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def works_by_word(self) -> bool:
        return (
            self.encode(pa.array([_PROBE_TEXT]))
            .flatten()
            .equals(self.encode_words(pa.array(_PROBE_TEXT.split())).flatten())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [self._ids[:0]]
        for chunk in chunk_by_size(
            pc.binary_length(texts).to_numpy(), _TOKENIZER_CALL_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(encoded_chunks)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, caching their letters and trailing punctuation separately.

        Most words are letters followed by optional punctuation, and those parts have much lower cardinality than
        whole words.
        """
        stripped = pc.ascii_rtrim(words, string.punctuation)
        # Don't split after U+0130 or a letter of three or more bytes: these can normalize to a letter plus a
        # combining mark, and the mark would be tokenized together with the punctuation.
        last_char = pc.utf8_slice_codeunits(stripped, -1)
        has_safe_ending = pc.and_(
            pc.less(pc.binary_length(last_char), 3), pc.not_equal(last_char, "İ")
        )
        can_split = pc.and_(pc.utf8_is_alpha(stripped), has_safe_ending)
        lengths, split_at = (
            pc.binary_length(arr).to_numpy()
            for arr in (words, pc.if_else(can_split, stripped, words))
        )
        data = pc.if_else(can_split, pc.ascii_lower(words), words).buffers()[2]
        parts = to_string_array(
            data, np.stack([split_at, lengths - split_at], axis=1).ravel()
        ).dictionary_encode()
        token_ids, token_counts = from_list_array(
            self._recall(parts.dictionary).take(parts.indices)
        )
        return to_list_array(token_ids, token_counts[::2] + token_counts[1::2])

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: _REMEMBERED_WORDS // 2],
                self._ids[: _REMEMBERED_WORDS // 2],
            )
        input_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        new_words = distinct_words.take(misses)
        is_alpha = pc.utf8_is_alpha(new_words).to_numpy(zero_copy_only=False)
        cache_indices[np.concatenate([misses[is_alpha], misses[~is_alpha]])] = len(
            self._words
        ) + np.arange(len(misses))
        alpha_words = new_words.filter(is_alpha)
        other_words = new_words.filter(~is_alpha)
        token_ids = pa.concat_arrays(
            [self._ids, self._encode_plain_words(alpha_words), self.encode(other_words)]
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, alpha_words, other_words]),
            token_ids,
        )
        return token_ids.take(cache_indices)

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words by joining them into lines and splitting the output at end-of-word tokens.

        The library is twice as fast on lines as on single words. Each alphabetic word produces at least one
        end-of-word token. Falls back to encoding words individually if the total shows that any word produced
        more than one, or if the vocabulary has no end-of-word tokens.
        """
        if self._is_ending.any():
            lines = to_list_array(
                words, np.bincount(np.arange(len(words)) // _WORDS_PER_LINE)
            )
            token_ids = self.encode(pc.binary_join(lines, " ")).flatten().to_numpy()
            word_ends = np.flatnonzero(self._is_ending[token_ids]) + 1
            if len(word_ends) == len(words):
                return to_list_array(token_ids, np.diff(word_ends, prepend=0))
        return self.encode(words)


@lru_cache(maxsize=1)
def _get_tokenizer(tokenizer_json: str) -> _CachingTokenizer:
    return _CachingTokenizer(tokenizer_json)
