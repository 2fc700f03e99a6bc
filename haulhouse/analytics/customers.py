"""Customer analytics: on-time delivery, ABC classification, cohort retention and duplicate account detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions import clock
from haulhouse.functions.amounts import MONEY_TYPE, zero_if_null, total_cost
from haulhouse.model import views
from haulhouse.operators.quantiles import frequency_distribution, percentile
from haulhouse.operators.scan import before, overall, with_window_aggregates
from haulhouse.operators.similarity import find_one_edit_pairs


def compute_on_time_delivery(shipments: DataFrame) -> DataFrame:
    """Compute the on-time rate and exact delay percentiles, in minutes, by customer and planned arrival year."""
    delays = shipments.select(
        "customer_id",
        F.year("planned_arrival").alias("year"),
        (
            clock.elapsed_seconds("planned_arrival", "arrived_at").cast("double") / 60
        ).alias("delay"),
    )
    delivery_count = F.sum("frequency")
    on_time_count = zero_if_null(F.sum(F.when(F.col("delay") <= 0, F.col("frequency"))))
    return (
        frequency_distribution(delays, ["customer_id", "year"], "delay")
        .groupBy("customer_id", "year")
        .agg(
            delivery_count.alias("deliveries"),
            on_time_count.alias("on_time"),
            (on_time_count / delivery_count).alias("on_time_rate"),
            percentile("delay", 50).alias("median_delay"),
            percentile("delay", 90).alias("p90_delay"),
        )
    )


def assign_abc_classes(
    shipments: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with a positive cost to serve, highest first, with their cumulative cost share and ABC class.

    A customer is in class A if higher-ranked customers account for less than ``a_percent`` of the total cost,
    in B if they account for less than ``b_percent``, and otherwise in C.
    """
    cost = F.col("total_cost")
    totals = (
        shipments.groupBy("customer_id")
        .agg(F.sum(total_cost()).cast(MONEY_TYPE).alias("total_cost"))
        .filter(cost > 0)
    )
    ranked = with_window_aggregates(
        totals.withColumn("descending_cost", -cost),
        [],
        ["descending_cost", "customer_id"],
        customers_before=before(F.sum, F.lit(1)),
        cost_before=before(F.sum, cost),
        all_cost=overall(F.sum, cost),
    )
    preceding_cost = F.col("cost_before").cast(MONEY_TYPE)
    grand_total = F.col("all_cost").cast(MONEY_TYPE)
    abc_class = (
        F.when(preceding_cost * 100 < grand_total * a_percent, "A")
        .when(preceding_cost * 100 < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "total_cost",
        (F.col("customers_before") + 1).alias("cost_rank"),
        ((preceding_cost + cost).cast("double") / grand_total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def compute_cohort_retention(shipments: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for cohorts defined by first shipment month."""
    active_months = (
        views.departures(shipments)
        .select("customer_id", clock.truncate_to_month("departed_at").alias("month"))
        .distinct()
    )

    # In both windows, each partition has at most one row per month.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            clock.year_month("first_month").alias("cohort_month"),
            (clock.month_index("month") - clock.month_index("first_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def find_fuzzy_name_matches(customers: DataFrame) -> DataFrame:
    """Find pairs of accounts whose trimmed, lowercased names are within an edit distance of 1."""
    normalized = customers.select(
        "customer_id", F.trim(F.lower("customer_name")).alias("name"), "location_id"
    )
    return find_one_edit_pairs(
        normalized.filter(F.col("name") != ""), "customer_id", "name"
    ).select(
        F.col("first.customer_id").alias("first_id"),
        F.col("second.customer_id").alias("second_id"),
        "edit_distance",
        (F.col("first.location_id") == F.col("second.location_id")).alias(
            "same_location"
        ),
    )
