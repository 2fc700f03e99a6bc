"""Similarity self-join that finds all strings within edit distance 1 without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.combine import lookup_join, with_shuffle_hint, spread
from haulhouse.sources.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, key_col: str, text_col: str, block_rows: int = 1000
) -> DataFrame:
    """Find pairs of rows whose ``text_col`` values have a Levenshtein distance of at most 1.

    Returns the two rows as the structs ``first`` and ``second``, ordered by ``key_col``, and their
    ``edit_distance``. Candidates come from distinct strings, so duplicates only add the cost of their own pairs.
    Duplicates are salted into blocks of about ``block_rows`` rows, and each block pair is processed independently.
    """
    record = F.struct(key_col, *(column for column in df.columns if column != key_col))
    hashed = df.filter(F.isnotnull(text_col)).select(
        F.xxhash64(text_col).alias("hash"), text_col, record.alias("record")
    )
    text_counts = materialize(hashed.groupBy("hash", text_col).count())
    self_pairs = text_counts.filter(F.col("count") > 1).select(
        F.col("hash").alias("low"), F.col("hash").alias("high")
    )
    candidates = (
        _find_one_edit_hash_pairs(text_counts, text_col).union(self_pairs).distinct()
    )

    block_id = F.pmod(
        F.xxhash64(F.col("record")[key_col]), F.ceil(F.col("count") / block_rows)
    ).alias("block")
    with_counts = lookup_join(
        hashed, with_shuffle_hint(text_counts), ["hash", text_col]
    )
    blocks = materialize(
        with_counts.groupBy("hash", block_id).agg(F.collect_list("record"))
    )
    low_blocks, high_blocks = (
        blocks.toDF(side, f"{side}_block", f"{side}_records")
        for side in ("low", "high")
    )
    block_pairs = candidates.join(with_shuffle_hint(low_blocks), "low").join(
        with_shuffle_hint(high_blocks), "high"
    )

    a, b = F.col("a"), F.col("b")
    return (
        spread(block_pairs, "low", "low_block", "high", "high_block")
        .withColumn("a", F.explode("low_records"))
        .withColumn("b", F.explode("high_records"))
        .filter((F.col("low") != F.col("high")) | (a[key_col] < b[key_col]))
        .select(
            F.least(a, b).alias("first"),
            F.greatest(a, b).alias("second"),
            F.levenshtein(a[text_col], b[text_col]).alias("edit_distance"),
        )
        .filter(F.col("edit_distance") <= 1)
    )


def _find_one_edit_hash_pairs(texts: DataFrame, text_col: str) -> DataFrame:
    """Return ``low`` and ``high`` hashes of strings one edit apart. Only hash collisions cause false positives.

    Strings that differ by a substitution match once that position is deleted from both. Strings that differ
    by a deletion match once it is applied to the longer one. Each string is therefore indexed by itself
    (position 0) and by each of its single-character deletion variants.
    """
    position = F.col("cut")
    variant = F.concat(
        F.substr(text_col, F.lit(1), position - 1), F.substr(text_col, position + 1)
    )
    exploded = texts.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    deletion_index = exploded.select(
        F.xxhash64(variant).alias("remainder"), "cut", "hash"
    )
    return (
        with_shuffle_hint(deletion_index)
        .join(deletion_index.toDF("remainder", "other_cut", "other_hash"), "remainder")
        .filter(
            (F.col("hash") != F.col("other_hash"))
            & F.col("other_cut").isin(position, 0)
        )
        .select(
            F.least("hash", "other_hash").alias("low"),
            F.greatest("hash", "other_hash").alias("high"),
        )
    )
