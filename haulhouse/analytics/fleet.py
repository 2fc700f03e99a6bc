"""Fleet analytics: utilization, load factor, peak concurrency and fuel consumption outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions import clock, alias_columns, record
from haulhouse.functions.amounts import zero_if_null
from haulhouse.functions.text import label
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.operators.combine import lookup_join
from haulhouse.operators.quantiles import frequency_distribution, median, percentile
from haulhouse.reports.shared import UNDERUSED_THRESHOLD_DAYS
from haulhouse.sources.scratch import materialize
from haulhouse.warehouse.calendar import Calendar


def compute_monthly_utilization(
    source: Tables, calendar: Calendar, below_days: int = UNDERUSED_THRESHOLD_DAYS
) -> DataFrame:
    """Compute each vehicle's busy days and hours over the whole of every month that overlaps ``calendar``.

    Unlike the underused vehicles report, this includes idle months and counts each day of a multi-day trip.
    Hours in which trips overlap are counted once.
    """
    first_month, last_month = (
        clock.truncate_to_month(clock.date_literal(day))
        for day in (calendar.first_day, calendar.as_of)
    )
    segments = _split_trips_by_month(
        views.trips(source["shipments"]), first_month, last_month
    )

    # Segments are deduplicated by start, so partition size is bounded by the timestamps in a month, not by trip count.
    preceding_window = (
        Window.partitionBy("plate", "month")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlap_start = F.least(
        "end", F.greatest("start", F.max("end").over(preceding_window))
    )
    monthly_usage = (
        segments.select(
            "plate",
            "month",
            clock.elapsed_seconds(non_overlap_start, "end").alias("seconds"),
            (
                clock.day_bitmask(_to_inclusive_end("end")) * 2
                - clock.day_bitmask("start")
            ).alias("days"),
        )
        .groupBy("plate", "month")
        .agg(
            F.bit_count(F.bit_or("days")).alias("days"),
            F.sum("seconds").alias("seconds"),
        )
    )
    return (
        source["vehicles"]
        .select(
            "plate", F.explode(_month_sequence(first_month, last_month)).alias("month")
        )
        .join(monthly_usage, ["plate", "month"], "left")
        .select(
            "plate",
            clock.year_month("month").alias("year_month"),
            zero_if_null("days").alias("busy_days"),
            clock.to_hours(zero_if_null("seconds")).alias("busy_hours"),
            (zero_if_null("days") < below_days).alias("underused"),
        )
    )


def _split_trips_by_month(
    trips: DataFrame, first_month: Column, last_month: Column
) -> DataFrame:
    """Split trips at month boundaries, keeping the longest segment per ``plate``, ``month`` and ``start``."""
    from_month = F.greatest(clock.truncate_to_month("departed_at"), first_month)
    to_month = F.least(
        clock.truncate_to_month(_to_inclusive_end("arrived_at")), last_month
    )
    return (
        trips.filter(from_month <= to_month)
        .withColumn("month", F.explode(_month_sequence(from_month, to_month)))
        .groupBy(
            "plate",
            "month",
            F.greatest("departed_at", clock.start_of_day("month")).alias("start"),
        )
        .agg(
            F.max(
                F.least("arrived_at", clock.start_of_day(F.add_months("month", 1)))
            ).alias("end")
        )
    )


def _month_sequence(first_month: Column, last_month: Column) -> Column:
    offsets = F.sequence(
        F.lit(0), clock.month_index(last_month) - clock.month_index(first_month)
    )
    return F.transform(offsets, lambda offset: F.add_months(first_month, offset))


def _to_inclusive_end(exclusive_end: str) -> Column:
    return F.col(exclusive_end) - F.expr("INTERVAL 1 MICROSECOND")


def load_factor(source: Tables) -> DataFrame:
    """Compute overall and median weight-to-capacity ratios and overload counts by vehicle type and departure month."""
    vehicles_with_capacity = source["vehicles"].filter(F.col("capacity_tons") > 0)
    vehicles = vehicles_with_capacity.select(
        "plate", label("vehicle_type"), "capacity_tons"
    )
    loads = (
        views.departures(source["shipments"])
        .filter(F.col("weight_tons") >= 0)
        .select(
            "plate",
            clock.truncate_to_month("departed_at").alias("month"),
            "weight_tons",
        )
        .join(vehicles, "plate")
        .withColumn(
            "load",
            F.col("weight_tons").cast("double") / F.col("capacity_tons").cast("double"),
        )
    )
    group_cols = ["vehicle_type", "month"]
    return (
        frequency_distribution(
            loads,
            group_cols,
            "load",
            F.sum("weight_tons").alias("tons"),
            F.sum("capacity_tons").alias("room"),
        )
        .groupBy("vehicle_type", clock.year_month("month").alias("year_month"))
        .agg(
            F.sum("frequency").alias("shipments"),
            zero_if_null(F.sum(F.when(F.col("load") > 1, F.col("frequency")))).alias(
                "overloaded"
            ),
            (F.sum("tons").cast("double") / F.sum("room").cast("double")).alias(
                "load_factor"
            ),
            median("load").alias("median_load"),
        )
    )


def compute_peak_concurrent_trips(
    shipments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute the peak number of concurrent trips, and when it is first reached, for each day of ``calendar``.

    Uses a sweep line in which a departure is +1 and an arrival is -1. Each day's running sum is computed
    independently from 0, then offset by the net change of all preceding days.
    """
    trip_events = F.array(
        record(at=F.greatest("departed_at", calendar.start), step=F.lit(1)),
        record(at="arrived_at", step=F.lit(-1)),
    )
    day_start_events = calendar.dates(shipments.sparkSession).select(
        alias_columns(at=clock.start_of_day("date"), step=F.lit(0))
    )
    deltas = (
        views.trips(shipments)
        .filter(F.col("arrived_at") > calendar.start)
        .select(F.inline(trip_events))
        .filter(F.col("at") < calendar.end)
        .unionByName(day_start_events)
        .groupBy("at")
        .agg(F.sum("step").alias("step"))
        .withColumn("calendar_date", clock.to_date("at"))
    )

    # The first window covers one day's distinct timestamps. The second is unpartitioned but has only one row per day.
    running_delta = F.sum("step").over(
        Window.partitionBy("calendar_date").orderBy("at")
    )
    opening_count = F.sum("net").over(Window.orderBy("calendar_date")) - F.col("net")
    return (
        deltas.withColumn("level", running_delta)
        .groupBy("calendar_date")
        .agg(
            F.sum("step").alias("net"),
            F.max("level").alias("rise"),
            F.min_by("at", F.struct(-F.col("level"), "at")).alias("peak_at"),
        )
        .select(
            "calendar_date",
            (opening_count + F.col("rise")).alias("peak_trips"),
            "peak_at",
        )
    )


def find_fuel_outliers(source: Tables, mad_threshold: int = 5) -> DataFrame:
    """Find shipments whose fuel per kilometre is more than ``mad_threshold`` MADs above their vehicle type's median.

    The median and median absolute deviation (MAD) are robust to outliers, unlike the mean. Only shipments
    with a known distance for every leg are included.
    """
    route_distances = (
        source["routes"]
        .filter(F.col("distance_km") > 0)
        .select("route_id", "distance_km")
    )
    shipment_distances = (
        source["shipment_routes"]
        .join(route_distances, "route_id", "left")
        .groupBy("shipment_id")
        .agg(
            F.sum("distance_km").alias("km"),
            F.every(F.isnotnull("distance_km")).alias("is_complete"),
        )
        .filter("is_complete")
    )
    fuel_usage = materialize(
        source["shipments"]
        .filter(F.col("fuel_used") > 0)
        .join(shipment_distances, "shipment_id")
        .join(source["vehicles"].select("plate", label("vehicle_type")), "plate")
        .select(
            "shipment_id",
            "plate",
            "vehicle_type",
            F.expr("1000L * fuel_used DIV km").alias("ml_per_km"),
        )
    )
    deviation = F.col("ml_per_km") - F.col("type_median")
    medians = _compute_lower_medians(
        fuel_usage, ["vehicle_type"], F.col("ml_per_km"), "type_median"
    )
    type_stats = _compute_lower_medians(
        lookup_join(fuel_usage, medians, ["vehicle_type"]),
        medians.columns,
        F.abs(deviation),
        "type_mad",
    )
    return lookup_join(fuel_usage, type_stats, ["vehicle_type"]).filter(
        deviation > mad_threshold * F.col("type_mad")
    )


def _compute_lower_medians(
    df: DataFrame, group_cols: list[str], value: Column, output_col: str
) -> DataFrame:
    distribution = frequency_distribution(
        df.withColumn("value", value), group_cols, "value"
    )
    return materialize(
        distribution.groupBy(group_cols).agg(percentile("value", 50).alias(output_col))
    )
