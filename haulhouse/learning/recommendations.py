"""Recommends cargo types a customer has not shipped yet. Window partitions hold at most one row per cargo type."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.amounts import zero_if_null
from haulhouse.functions.clock import start_of_day
from haulhouse.model.table import Tables
from haulhouse.operators.combine import lookup_join
from haulhouse.operators.keys import with_dense_key
from haulhouse.sources.scratch import materialize


def recommend_cargo(source: Tables, cutoff: date, top_k: int = 3) -> DataFrame:
    """Return each customer's ``top_k`` cargo types among those that only other customers shipped before ``cutoff``.

    Each type a customer ships is a ``specialty``, with a weight (``degree``) that increases with the customer's
    load count and the type's rarity. The customer belongs to that specialty's peer group with the same weight.
    A type's ``score`` is the share of peers that ship it, averaged over the customer's specialties. Each peer group
    is smoothed with one average customer, which shrinks the scores of small groups toward global popularity.
    """
    usage_df = materialize(
        source["shipments"]
        .filter(F.col("departed_at") < start_of_day(cutoff))
        .join(source["shipment_cargo"], "shipment_id")
        .groupBy("customer_id", "cargo_type_id")
        .agg(F.count("*").alias("loads"))
        .join(source["cargo_types"], "cargo_type_id", "left_semi")
    )
    popularity_df = _rank_by_popularity(usage_df)
    specialties_df = _compute_specialty_weights(usage_df, popularity_df)
    group_sizes_df = specialties_df.groupBy("specialty").agg(
        F.sum("degree").alias("peers")
    )
    votes_df = lookup_join(specialties_df, group_sizes_df, ["specialty"]).withColumn(
        "vote", F.col("degree") / (F.col("peers") + 1)
    )
    grouped_usage = usage_df.join(specialties_df, "customer_id").groupBy(
        "specialty", "cargo_type_id"
    )
    peer_candidates_df = lookup_join(
        votes_df, grouped_usage.agg(F.sum("degree").alias("shippers")), ["specialty"]
    )

    # A type that no peer ships can only be recommended if it is among the (own_types + top_k) most popular.
    customers_df = votes_df.groupBy("customer_id").agg(
        F.sum("vote").alias("votes"), F.count("*").alias("own_types")
    )
    ranks_df = customers_df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("own_types") + top_k))
    )
    popular_candidates_df = lookup_join(ranks_df, popularity_df, ["place"])
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "cargo_type_id"
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(
        zero_if_null("peer_score") + F.col("votes") * F.col("popularity"), 12
    )
    return (
        peer_candidates_df.unionByName(popular_candidates_df, allowMissingColumns=True)
        .groupBy("customer_id", "cargo_type_id")
        .agg(F.sum(F.col("vote") * F.col("shippers")).alias("peer_score"))
        .join(popularity_df, "cargo_type_id")
        .join(customers_df, "customer_id")
        .withColumn("score", score)
        .join(usage_df, ["customer_id", "cargo_type_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("suggestion_rank"),
            "cargo_type_id",
            "score",
        )
        .filter(F.col("suggestion_rank") <= top_k)
    )


def _rank_by_popularity(usage_df: DataFrame) -> DataFrame:
    """Return each cargo type's ``popularity`` (the share of customers that ship it) and its rank as ``place``."""
    n_customers = max(usage_df.select("customer_id").distinct().count(), 1)
    popularity_df = usage_df.groupBy("cargo_type_id").agg(
        (F.count("*") / n_customers).alias("popularity")
    )
    return with_dense_key(
        popularity_df, [F.desc("popularity"), "cargo_type_id"], "place"
    )


def _compute_specialty_weights(
    usage_df: DataFrame, popularity_df: DataFrame
) -> DataFrame:
    """Return the weight (``degree``) of each customer's ``specialty``, normalized to sum to 1 per customer."""
    raw_weight = F.pow(F.col("loads") * F.log1p(1 / F.col("popularity")), 2)
    weight = raw_weight / F.sum(raw_weight).over(Window.partitionBy("customer_id"))
    joined_df = usage_df.join(popularity_df, "cargo_type_id")
    return materialize(
        joined_df.select(
            "customer_id",
            F.col("cargo_type_id").alias("specialty"),
            weight.alias("degree"),
        )
    )
