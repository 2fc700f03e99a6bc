"""Top-N per group and stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.operators.combine import lookup_join
from haulhouse.operators.scan import before, with_window_aggregates


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], score_col: str, limit: int, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``score_col`` as ``rank_col`` and keep ranks up to ``limit``.

    Ties share a rank and leave gaps, so a group may return more than ``limit`` rows. Filtering directly
    on the rank lets Spark prune lower-ranked rows from each input partition before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(score_col)))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], key_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample exactly ``sample_size`` rows per stratum, or all rows of a smaller stratum.

    Rows are ordered by a seeded hash of the unique ``key_col``, so the sample does not depend on the physical
    data layout. Adds ``stratum_size`` and ``sample_weight``, the number of rows each sampled row represents.
    """
    if sample_size < 1:
        raise ValueError("The sample size must be at least 1.")
    hashed = df.withColumn("_ticket", F.xxhash64(F.lit(seed), key_col))
    if sample_size < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Below this threshold, Spark shuffles only the lowest-hash rows per stratum from each input partition.
        row_number = F.row_number().over(
            Window.partitionBy(*strata_cols).orderBy("_ticket", key_col)
        )
        sampled = hashed.withColumn("_place", row_number).filter(
            F.col("_place") <= sample_size
        )
    else:
        ranked = with_window_aggregates(
            hashed, strata_cols, ["_ticket", key_col], _ahead=before(F.sum, F.lit(1))
        )
        sampled = ranked.filter(F.col("_ahead") < sample_size)

    stratum_sizes = df.groupBy(*strata_cols).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return lookup_join(sampled, stratum_sizes, strata_cols).select(
        *df.columns, "stratum_size", weight.alias("sample_weight")
    )
