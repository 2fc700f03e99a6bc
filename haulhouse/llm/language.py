"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its distinctive n-grams. The filters share their hash functions and are stored
with one bit per language in every slot, so the bitwise AND of an n-gram's slots gives all languages that contain
it. A text's hits are counted per language and corrected for that filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.functions import ColumnOrName, alias_columns
from haulhouse.llm.arrays import BitVector, concat_ranges
from haulhouse.llm.documents import sanitize_text
from haulhouse.llm.tasks import Columns, map_slices, make_text_udf
from haulhouse.llm.texts import Characters, ngram_hashes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_SIZES = (3, 4, 5)
# Odd multipliers for the filters' multiply-shift hash functions. Kept below 2**31 so that products fit in a long.
_HASH_MULTIPLIERS = (0x7FEB352D, 0x2C1B3C6D)
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``i % 8`` of ``masks[i // 8, slot]`` stores that slot for ``languages[i]``."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's most likely language and its n-gram hit rate, corrected for false positives."""
        characters = Characters(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for hashes, starts, ends in _hash_ngrams(characters):
            ngram_counts += ends - starts
            masks = self._languages_holding(hashes)
            for lang_id in range(len(self.languages)):
                matches = BitVector(masks[lang_id // 8] & (1 << lang_id % 8))
                hits[lang_id] += matches.rank(ends) - matches.rank(starts)

        # Correct for false positives: a filter matches a known fraction of n-grams that were never inserted.
        fp_rates = self.false_positive_rates[:, None]
        scores = (hits / np.maximum(ngram_counts, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        undetermined_scores = np.where(ngram_counts > 0, -np.inf, np.inf)
        best_lang_ids = np.vstack([scores, undetermined_scores]).argmax(axis=0)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_lang_ids),
            "score": np.minimum(scores.max(axis=0, initial=0), 1),
        }

    def _languages_holding(self, hashes: np.ndarray) -> np.ndarray:
        shift = 33 - self.masks.shape[1].bit_length()
        matches, *other_masks = (
            self.masks.take(hashes * multiplier >> shift, axis=1)
            for multiplier in _HASH_MULTIPLIERS
        )
        for masks in other_masks:
            matches &= masks
        return matches


def fit_language_filters(
    labelled: DataFrame,
    examples_per_language: int = 1000,
    slot_bits: int = 21,
    min_ratio: float = 0.2,
) -> LanguageFilters:
    """Fit filters on the ``text`` and ``lang`` of about ``examples_per_language`` distinct texts, sampled by hash.

    An n-gram is added to a language's filter if its frequency there is at least ``min_ratio`` times its highest
    frequency in any language, so that a few foreign lines do not contaminate the filters. Rows with a null ``lang``
    or ``text`` are ignored. The filters use ``2 ** slot_bits`` bits per language, for at most ``MAX_LANGUAGES``
    languages.
    """
    labelled = labelled.select(F.col("lang").cast("string"), "text").dropna()
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = sorted(text_counts)
    bitsets = np.zeros((len(languages), 1 << slot_bits - 6), "<i8")
    if languages:
        lang_id_col = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast(
            "int"
        )
        cutoffs = F.lit(
            [
                _SAMPLING_BUCKETS * examples_per_language / text_counts[language]
                for language in languages
            ]
        )
        examples = labelled.filter(
            F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS))
            < F.get(cutoffs, lang_id_col)
        )
        ngrams = _select_distinctive_ngrams(
            examples.select(
                *alias_columns(language=lang_id_col, text=sanitize_text())
            ).distinct(),
            min_ratio,
        )
        language, word_index, bits = (
            column.to_numpy()
            for column in _pack_filter_bits(ngrams, slot_bits).toArrow().columns
        )
        bitsets[language, word_index] = bits

    masks = np.zeros((len(languages) // 8 + 1, 1 << slot_bits), np.uint8)
    for language, bits in enumerate(bitsets):
        masks[language // 8] |= (
            np.unpackbits(bits.view(np.uint8), bitorder="little") << language % 8
        )
    fill_ratios = np.bitwise_count(bitsets.view(np.uint64)).sum(axis=1) / (
        1 << slot_bits
    )
    return LanguageFilters(languages, masks, fill_ratios ** len(_HASH_MULTIPLIERS))


def predict_language(
    spark: SparkSession, filters: LanguageFilters, text: ColumnOrName = "text"
) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` (0 to 1) that depends only on the text.

    Text that is null or contains no letters is labelled ``und`` with score 0, as is all text if ``filters`` has no
    languages. Ties between languages are broken alphabetically.
    """
    broadcast_filters = spark.sparkContext.broadcast(filters)
    return make_text_udf(
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )(sanitize_text(text))


def filter_known_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Return the rows, unchanged, whose text matches a known language with a score of at least ``min_score``."""
    prediction = predict_language(documents.sparkSession, filters)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _hash_ngrams(
    characters: Characters,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash at every position and the start and end offsets of each text's n-grams."""
    for size in _NGRAM_SIZES:
        hashes = ngram_hashes(characters.codes, size)
        hashes ^= hashes >> 15
        starts = np.minimum(characters.offsets[:-1], len(hashes))
        yield hashes, starts, np.maximum(characters.offsets[1:] - size + 1, starts)


def _select_distinctive_ngrams(examples: DataFrame, min_ratio: float) -> DataFrame:
    """Select the ``gram`` hashes to insert into the filter of each ``language``."""
    partial_counts = map_slices(
        examples, _count_ngrams, "language int, gram long, n long", 4 << 20
    )
    counts = partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # The broadcast totals and each window partition are small: at most one row per language.
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    frequency = F.col("n") / F.col("total")
    ratios = counts.join(F.broadcast(totals), "language").withColumn(
        "ratio", frequency / F.max(frequency).over(Window.partitionBy("gram"))
    )
    return ratios.filter(F.col("ratio") >= min_ratio)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            for hashes, starts, ends in _hash_ngrams(
                Characters(batch["text"].filter(lang_ids == lang_id))
            ):
                ngrams, counts = np.unique(
                    hashes[concat_ranges(starts, ends - starts)], return_counts=True
                )
                yield {
                    "language": np.full(len(ngrams), lang_id),
                    "gram": ngrams,
                    "n": counts,
                }


def _pack_filter_bits(ngrams: DataFrame, slot_bits: int) -> DataFrame:
    """Return the non-zero 64-bit words of each language's filter."""
    products = (F.col("gram") * multiplier for multiplier in _HASH_MULTIPLIERS)
    slots = F.array(
        *(
            F.shiftright(product.bitwiseAND(0xFFFFFFFF), 32 - slot_bits)
            for product in products
        )
    )
    return (
        ngrams.select("language", F.explode(slots).alias("slot"))
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
    )
