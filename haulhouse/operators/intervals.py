"""Find overlapping time intervals with an equi-join on time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns
from haulhouse.functions.clock import epoch_seconds

# Bucket widths start at 15 minutes and grow 8x per level. Twelve levels cover any timestamp range.
_MIN_BUCKET_SECONDS = 900
_BUCKET_WIDTH_FACTOR = 8


def overlapping_pairs(
    intervals: DataFrame, group_col: str, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return each pair of overlapping intervals in a group once. Ends are exclusive and must be after their starts.

    The result has ``group_col``, the smaller and larger key as ``first_id`` and ``second_id``,
    ``overlap_start`` and ``overlap_end``.

    Two intervals overlap if the later one starts inside the earlier one. Each interval is assigned to one or
    two time buckets of about its own length, and each start time probes one bucket of every width in use. Only
    nearby intervals are compared, a skewed group is distributed across its buckets, and a long interval costs
    no more than a short one.
    """
    start_seconds = epoch_seconds(start_col)
    end_seconds = epoch_seconds(end_col)
    level = F.ceil(
        F.log(
            float(_BUCKET_WIDTH_FACTOR),
            F.greatest((end_seconds - start_seconds) / _MIN_BUCKET_SECONDS, F.lit(1)),
        )
    )
    spans = intervals.select(
        group_col,
        F.struct(
            F.col(start_col).alias("start"),
            F.col(key_col).alias("id"),
            F.col(end_col).alias("end"),
        ).alias("span"),
        start_seconds.alias("first"),
        end_seconds.alias("last"),
        (F.pow(_BUCKET_WIDTH_FACTOR, level) * _MIN_BUCKET_SECONDS)
        .cast("long")
        .alias("width"),
    )
    widths = F.lit(
        [row.width for row in spans.select("width").distinct().collect()]
    ).cast("array<long>")

    first_bucket, last_bucket = (
        F.floor(F.col(bound) / F.col("width")) for bound in ("first", "last")
    )
    bucketed = spans.select(
        group_col,
        "width",
        *alias_columns(bin=F.explode(F.sequence(first_bucket, last_bucket)), a="span"),
    )
    probes = spans.withColumn("width", F.explode(widths)).select(
        group_col, "width", *alias_columns(bin=first_bucket, b="span")
    )

    earlier, later = F.col("a"), F.col("b")
    return (
        bucketed.join(probes, [group_col, "width", "bin"])
        .filter((earlier < later) & (later["start"] < earlier["end"]))
        .select(
            group_col,
            F.least(earlier["id"], later["id"]).alias("first_id"),
            F.greatest(earlier["id"], later["id"]).alias("second_id"),
            later["start"].alias("overlap_start"),
            F.least(earlier["end"], later["end"]).alias("overlap_end"),
        )
    )
