"""Schedule analytics: double bookings, empty moves, backhauls, load consolidation, trip durations and driver hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions import clock, alias_columns, record
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.operators.intervals import overlapping_pairs
from haulhouse.operators.packing import pack
from haulhouse.operators.quantiles import frequency_distribution, median, percentile
from haulhouse.operators.scan import after, with_window_aggregates
from haulhouse.sources.extract import with_distinct_links
from haulhouse.warehouse.calendar import Calendar


def find_double_bookings(shipments: DataFrame) -> DataFrame:
    """Find all pairs of overlapping trips on the same vehicle. Back-to-back trips do not count as overlapping."""
    return overlapping_pairs(
        views.trips(shipments), "plate", "shipment_id", "departed_at", "arrived_at"
    )


def empty_moves(source: Tables) -> DataFrame:
    """Compute each vehicle's turnarounds, idle hours and empty moves between consecutive trips.

    A turnaround is ``located`` if both trips have a known route. A located turnaround is an empty move if
    no route of the later trip starts where a route of the earlier one ended.
    """
    trips = views.trips(source["shipments"]).select(
        "plate", "departed_at", "shipment_id", "arrived_at"
    )
    order_cols = ["departed_at", "shipment_id"]
    trips_with_next = with_window_aggregates(
        trips, ["plate"], order_cols, next_trip=after(F.min, F.struct(*order_cols))
    )
    legs = source["shipment_routes"].join(source["routes"], "route_id")

    # A turnaround is keyed by its later trip. Each leg emits a drop-off for the turnaround after its trip
    # and a pick-up for the one before, which avoids a Cartesian product of the two trips' legs.
    idle_seconds = F.greatest(
        clock.elapsed_seconds("arrived_at", "next_trip.departed_at"), F.lit(0)
    )
    stops = F.array(
        record(
            turnaround="next_trip.shipment_id",
            location="destination_id",
            idle=idle_seconds,
        ),
        record(turnaround="shipment_id", location="origin_id", idle=F.lit(None)),
    )
    has_location = F.isnotnull("location")
    is_drop_off = F.isnotnull("idle")
    turnarounds = (
        trips_with_next.join(legs, "shipment_id", "left")
        .select("plate", F.inline(stops))
        .filter(F.isnotnull("turnaround"))
        .groupBy("plate", "turnaround", "location")
        .agg(
            F.max("idle").alias("idle"),
            F.bool_or(has_location & is_drop_off).alias("dropped_off"),
            F.bool_or(has_location & ~is_drop_off).alias("picked_up"),
        )
        .groupBy("plate", "turnaround")
        .agg(
            F.max("idle").alias("idle"),
            (F.bool_or("dropped_off") & F.bool_or("picked_up")).alias("located"),
            F.bool_or(F.col("dropped_off") & F.col("picked_up")).alias("stayed"),
        )
        .filter(F.isnotnull("idle"))
    )
    return turnarounds.groupBy("plate").agg(
        F.count("*").alias("turnarounds"),
        clock.to_hours(F.sum("idle")).alias("idle_hours"),
        F.count_if("located").alias("located"),
        F.count_if(F.col("located") & ~F.col("stayed")).alias("empty_moves"),
    )


def match_backhauls(source: Tables, max_wait_hours: int = 24) -> DataFrame:
    """Match each single-route, inter-region trip to the first departure on the reverse lane after it arrives.

    This is a forward as-of join: each arrival is sorted among the reverse lane's departures and matched
    to the next one, so the work does not grow with the number of candidate matches.
    """
    lanes = views.route_lanes(source).filter(
        F.col("origin_region") != F.col("destination_region")
    )
    trips = (
        views.trips(source["shipments"])
        .join(views.sole_routes(source), "shipment_id")
        .join(lanes, "route_id")
    )
    departure = record(
        leaving="origin_region",
        heading="destination_region",
        at="departed_at",
        departs=F.lit(True),
    )
    arrival = record(
        leaving="destination_region",
        heading="origin_region",
        at="arrived_at",
        departs=F.lit(False),
    )
    lane_events = with_window_aggregates(
        trips.select("shipment_id", F.inline(F.array(departure, arrival))),
        ["leaving", "heading"],
        ["at", "departs", "shipment_id"],
        offer=after(F.min, F.when(F.col("departs"), F.struct("at", "shipment_id"))),
    )
    within_max_wait = F.col("offer.at") <= F.col("at") + clock.hours(max_wait_hours)
    return lane_events.filter(~F.col("departs")).select(
        "shipment_id",
        F.col("heading").alias("origin_region"),
        F.col("leaving").alias("destination_region"),
        F.when(within_max_wait, F.col("offer.shipment_id")).alias("return_id"),
        F.when(within_max_wait, clock.elapsed_hours("at", "offer.at")).alias(
            "wait_hours"
        ),
    )


def consolidate_loads(source: Tables) -> DataFrame:
    """Bin-pack shipments by route and day, assigning each load to the trip of one of its shipments (``host_id``).

    Every shipment that is not its own host is an avoidable trip. Only shipments with a single, known route and a weight
    within their own vehicle's capacity are included. Shipments are never split, and no load exceeds its host's capacity.
    """
    routes = views.sole_routes(with_distinct_links(source)).join(
        source["routes"], "route_id", "left_semi"
    )
    scaled_amounts = {
        "weight": F.col("weight_tons") * 100,
        "capacity": F.col("capacity_tons") * 100,
    }
    items = (
        views.departures(source["shipments"])
        .join(source["vehicles"].select("plate", "capacity_tons"), "plate")
        .filter(
            (F.col("weight_tons") > 0)
            & (F.col("weight_tons") <= F.col("capacity_tons"))
        )
        .join(routes, "shipment_id")
        .select(
            "route_id",
            *alias_columns(
                departure_date=clock.to_date("departed_at"), id="shipment_id"
            ),
            *(
                amount.cast("long").alias(name)
                for name, amount in scaled_amounts.items()
            ),
        )
    )
    weight_tons, load_tons = (
        (F.col(name).cast("decimal(12,0)") / 100).cast("decimal(10,2)")
        for name in ("weight", "load")
    )
    return pack(items, ["route_id", "departure_date"]).select(
        F.col("id").alias("shipment_id"),
        "route_id",
        "departure_date",
        *alias_columns(weight_tons=weight_tons, host_id="host", load_tons=load_tons),
    )


def suggest_plan_revisions(
    source: Tables, period: Calendar, target_percentile: int = 80
) -> DataFrame:
    """Suggest new planned hours for routes whose plan does not match actual trip durations in ``period``.

    ``suggested_hours`` is the trip duration at ``target_percentile``, rounded up to whole hours.
    Drivers are rated against the plan, so a stale plan biases their ratings. Only single-route trips are included.
    There is no minimum sample size; the ``trips`` column reports it for each route.
    """
    trips = views.trips(source["shipments"]).filter(period.covers("departed_at"))
    hours = clock.elapsed_hours("departed_at", "arrived_at").alias("hours")
    durations = trips.join(views.sole_routes(source), "shipment_id").select(
        "route_id", hours
    )
    return (
        frequency_distribution(durations, ["route_id"], "hours")
        .groupBy("route_id")
        .agg(
            F.sum("frequency").alias("trips"),
            median("hours").alias("median_hours"),
            F.ceil(percentile("hours", target_percentile)).alias("suggested_hours"),
        )
        .join(source["routes"].select("route_id", "planned_hours"), "route_id")
        .filter(~F.col("planned_hours").eqNullSafe(F.col("suggested_hours")))
    )


def compute_driver_rolling_hours(source: Tables) -> DataFrame:
    """Compute daily hours, trailing seven-day hours and consecutive days worked per main driver and working day.

    A trip's full duration is attributed to its departure date.
    """
    daily_totals = (
        views.trips(source["shipments"])
        .join(views.main_driver_links(source), "shipment_id")
        .groupBy("worker_id", clock.to_date("departed_at").alias("work_date"))
        .agg(F.sum(clock.elapsed_seconds("departed_at", "arrived_at")).alias("seconds"))
        .withColumn("day", F.unix_date("work_date"))
    )

    # Each window partition has one row per day, regardless of the driver's trip count.
    driver_window = Window.partitionBy("worker_id").orderBy("day")
    day = F.col("day")
    is_streak_start = ~F.lag(day).over(driver_window).eqNullSafe(day - 1)
    return daily_totals.withColumn("streak_start", F.when(is_streak_start, day)).select(
        "worker_id",
        "work_date",
        clock.to_hours("seconds").alias("day_hours"),
        clock.to_hours(F.sum("seconds").over(driver_window.rangeBetween(-6, 0))).alias(
            "week_hours"
        ),
        (day - F.max("streak_start").over(driver_window) + 1).alias("streak_days"),
    )
