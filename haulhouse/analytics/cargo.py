"""Cargo analytics: volume allocation, lane trends and association rules."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions import clock
from haulhouse.functions.amounts import TONS_TYPE, zero_if_null, total_cost
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.sources.scratch import materialize


def allocate_cargo_volume(source: Tables) -> DataFrame:
    """Allocate tonnes and cost by destination region and cargo name, preserving the shipped totals.

    Each shipment is split evenly across its (cargo type, route) pairs. A shipment with no such pair
    is reported under a null region and a null cargo name.
    """
    legs = source["shipment_routes"].join(views.route_destinations(source), "route_id")
    region_shares = _compute_link_shares(legs, "destination_region")
    cargo_shares = _compute_link_shares(
        source["shipment_cargo"].join(views.cargo_names(source), "cargo_type_id"),
        "cargo_name",
    )
    share = F.coalesce(
        F.col("destination_region_share") * F.col("cargo_name_share"), F.lit(1.0)
    )
    return (
        source["shipments"]
        .join(region_shares.join(cargo_shares, "shipment_id"), "shipment_id", "left")
        .groupBy("destination_region", "cargo_name")
        .agg(
            F.count("*").alias("shipments"),
            F.sum(zero_if_null("weight_tons").cast("double") * share).alias(
                "allocated_tons"
            ),
            F.sum(total_cost().cast("double") * share).alias("allocated_cost"),
        )
    )


def _compute_link_shares(links: DataFrame, col_name: str) -> DataFrame:
    """Return one row per shipment and ``col_name`` value, with that value's share of the shipment's links."""
    link_counts = links.groupBy("shipment_id", col_name).count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("shipment_id"))
    return link_counts.select("shipment_id", col_name, share.alias(f"{col_name}_share"))


def compute_lane_monthly_trend(source: Tables) -> DataFrame:
    """Compute monthly legs and tonnes per lane, with prior-month, same-month-last-year and year-to-date tonnes."""
    lane_cols = ["origin_region", "destination_region"]
    monthly_totals = (
        views.departures(source["shipments"])
        .join(source["shipment_routes"], "shipment_id")
        .groupBy("route_id", clock.truncate_to_month("departed_at").alias("month"))
        .agg(F.count("*").alias("legs"), F.sum("weight_tons").alias("tons"))
        .join(views.route_lanes(source), "route_id")
        .groupBy(*lane_cols, "month")
        .agg(F.sum("legs").alias("legs"), F.sum("tons").alias("tons"))
    )

    # Use range frames over calendar months so a month without legs counts as 0 instead of being skipped.
    lane_window = Window.partitionBy(*lane_cols).orderBy(clock.month_index("month"))
    tonnage_metrics = {
        "tons": F.col("tons"),
        "previous_month_tons": F.sum("tons").over(lane_window.rangeBetween(-1, -1)),
        "previous_year_tons": F.sum("tons").over(lane_window.rangeBetween(-12, -12)),
        "year_to_date_tons": F.sum("tons").over(
            Window.partitionBy(*lane_cols, F.year("month")).orderBy("month")
        ),
    }
    return monthly_totals.select(
        *lane_cols,
        clock.year_month("month").alias("year_month"),
        "legs",
        *(
            zero_if_null(metric).cast(TONS_TYPE).alias(name)
            for name, metric in tonnage_metrics.items()
        ),
    )


def mine_association_rules(
    source: Tables, min_support_denominator: int = 1000, min_confidence: float = 0.1
) -> DataFrame:
    """Mine association rules between cargo types shipped together, with confidence and lift.

    A basket is the set of a shipment's known cargo types, so its size is bounded by the number of types.
    The minimum support is ``1 / min_support_denominator``.
    """
    known_cargo = source["shipment_cargo"].join(
        source["cargo_types"], "cargo_type_id", "left_semi"
    )
    items_by_shipment = known_cargo.groupBy("shipment_id").agg(
        F.collect_set("cargo_type_id").alias("items")
    )
    baskets = materialize(items_by_shipment.select("items"))
    basket_count = max(baskets.count(), 1)

    # FPGrowth rounds minSupport up to a count. Subtract half a basket so floating-point error cannot change it.
    min_support_count = -(-basket_count // min_support_denominator)
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=(min_support_count - 0.5) / basket_count,
        minConfidence=min_confidence,
    )
    return fp_growth.fit(baskets).associationRules.select(
        F.array_join(F.sort_array("antecedent"), ",").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * basket_count).cast("long").alias("baskets"),
        "confidence",
        "lift",
    )
