"""Report reconciliation between the normalised source model and the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.audits.star_losses import (
    find_dropped_shipments,
    count_route_dim_rows,
    add_exclusion_reason,
)
from haulhouse.functions import clock, alias_columns
from haulhouse.functions.amounts import MONEY_TYPE, TONS_TYPE, zero_if_null
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.reports.shared import UNDERUSED_THRESHOLD_DAYS
from haulhouse.warehouse.calendar import Calendar


def compare_cargo_volume_reports(source: Tables, calendar: Calendar) -> DataFrame:
    """Compare source and star tonnage by region and cargo name, with a breakdown of the difference.

    ``star_tons`` equals ``source_tons`` minus ``dropped_tons`` (missing from the fact table) plus ``multiplied_tons``
    (duplicated by route fan-out). Totals are derived from fan-out counts, which avoids building the star schema.
    """
    shipments = add_exclusion_reason(source, calendar).select(
        "shipment_id",
        zero_if_null("weight_tons").alias("weight_tons"),
        F.isnull("reason").alias("admitted"),
    )
    routes = views.route_destinations(source).join(
        count_route_dim_rows(source), "route_id", "left"
    )
    tons = F.col("tons")
    fanout = zero_if_null(F.when(F.col("admitted"), F.col("dim_rows")))
    measures = {
        "source_tons": tons,
        "star_tons": tons * fanout,
        "dropped_tons": F.when(fanout == 0, tons),
        "multiplied_tons": F.when(fanout > 0, tons * (fanout - 1)),
    }
    return (
        shipments.join(source["shipment_routes"], "shipment_id")
        .join(source["shipment_cargo"], "shipment_id")
        .groupBy("route_id", "cargo_type_id", "admitted")
        .agg(F.sum("weight_tons").alias("tons"))
        .join(routes, "route_id")
        .join(views.cargo_names(source), "cargo_type_id")
        .groupBy("destination_region", "cargo_name")
        .agg(
            *(
                zero_if_null(F.sum(expr)).cast(TONS_TYPE).alias(name)
                for name, expr in measures.items()
            )
        )
    )


def compare_toll_reports(source: Tables, calendar: Calendar) -> DataFrame:
    """Compare source and star tolls by month and destination type, with a breakdown of the difference.

    ``star_tolls`` equals ``source_tolls`` minus ``negative_tolls`` (ignored by the star report) minus ``dropped_tolls``
    (missing from the fact table) plus ``multiplied_tolls`` (duplicated when an origin has multiple centers).
    """
    shipments = views.departures(add_exclusion_reason(source, calendar)).select(
        "shipment_id",
        "toll_cost",
        *alias_columns(
            month=clock.truncate_to_month("departed_at"), admitted=F.isnull("reason")
        )
    )
    routes = views.route_destination_types(source).join(
        count_route_dim_rows(source), "route_id", "left"
    )
    paid = F.col("paid").cast("decimal(19,0)")
    refunded = F.col("refunded").cast("decimal(19,0)")
    source_fanout = F.col("copies")
    star_fanout = zero_if_null(F.when(F.col("admitted"), F.col("dim_rows")))
    measures = {
        "source_tolls": (paid + refunded) * source_fanout,
        "star_tolls": paid * star_fanout,
        "negative_tolls": refunded * source_fanout,
        "dropped_tolls": F.when(star_fanout == 0, paid * source_fanout),
        "multiplied_tolls": F.when(
            star_fanout > 0, paid * (star_fanout - source_fanout)
        ),
    }
    return (
        shipments.join(source["shipment_routes"], "shipment_id")
        .groupBy("route_id", "month", "admitted")
        .agg(
            *alias_columns(
                paid=F.sum(F.greatest("toll_cost", F.lit(0))),
                refunded=F.sum(F.least("toll_cost", F.lit(0))),
            )
        )
        .join(routes, "route_id")
        .groupBy(clock.year_month("month").alias("year_month"), "destination_type")
        .agg(
            *(
                zero_if_null(F.sum(expr)).cast(MONEY_TYPE).alias(name)
                for name, expr in measures.items()
            )
        )
    )


def compare_underuse_reports(
    source: Tables, calendar: Calendar, below_days: int = UNDERUSED_THRESHOLD_DAYS
) -> DataFrame:
    """Return vehicle-months where dropped shipments make the source and star underuse reports disagree.

    ``outcome`` is ``star_only`` if the vehicle only appears underused because of dropped shipments, ``source_only``
    if all its shipments that month were dropped, and ``different`` if both reports list it with different day counts.
    """
    dropped_shipments = find_dropped_shipments(source, calendar).select(
        "shipment_id", "reason"
    )
    source_days = F.col("source_days")
    star_days = F.col("star_days")
    outcome = (
        F.when(
            source_days < below_days,
            F.when(star_days == 0, "source_only").otherwise("different"),
        )
        .when(star_days.between(1, below_days - 1), "star_only")
        .alias("outcome")
    )
    return (
        views.departures(source["shipments"])
        .join(dropped_shipments, "shipment_id", "left")
        .groupBy("plate", clock.truncate_to_month("departed_at").alias("month"))
        .agg(
            clock.count_distinct_days("departed_at").alias("source_days"),
            zero_if_null(
                clock.count_distinct_days(
                    F.when(F.isnull("reason"), F.col("departed_at"))
                )
            ).alias("star_days"),
        )
        .filter(star_days < source_days)
        .join(source["vehicles"], "plate", "left_semi")
        .select(
            "plate",
            clock.year_month("month").alias("year_month"),
            source_days,
            star_days,
            outcome,
        )
        .filter(F.isnotnull("outcome"))
    )


def compare_cost_per_ton_reports(
    source_report: DataFrame, star_report: DataFrame
) -> DataFrame:
    """Return each center's cost per tonne in both reports, the ``difference`` (star minus source) and the ``outcome``."""
    # No null-safe join is needed: the star report has no null names, so a null source name should stay unmatched.
    joined = source_report.select(
        "center_name", F.col("cost_per_ton").alias("source_cost_per_ton")
    ).join(
        star_report.select(
            "center_name", F.col("cost_per_ton").alias("star_cost_per_ton")
        ),
        "center_name",
        "full",
    )
    difference = F.col("star_cost_per_ton") - F.col("source_cost_per_ton")
    outcome = (
        F.when(F.isnull("star_cost_per_ton"), "source_only")
        .when(F.isnull("source_cost_per_ton"), "star_only")
        .when(difference == 0, "equal")
        .otherwise("different")
    )
    return joined.withColumns(
        {"difference": difference.cast(MONEY_TYPE), "outcome": outcome}
    )
