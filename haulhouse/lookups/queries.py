"""Common lookup and aggregation queries that run on an extract."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.changes.feed import deduplicate_records
from haulhouse.defaults import EXTRACT_DAY
from haulhouse.functions import clock, alias_columns
from haulhouse.functions.amounts import MONEY_TYPE, TONS_TYPE, safe_divide, total_cost
from haulhouse.functions.text import full_name, label, format_plain_number
from haulhouse.model import views
from haulhouse.model.star import FACT_SHIPMENT
from haulhouse.model.vocabulary import BOOKED, INSERT, UNDER_WAY
from haulhouse.operators.ranking import top_with_ties
from haulhouse.plans.refresh import build_star_from_extract
from haulhouse.sources.extract import Extract
from haulhouse.warehouse.calendar import FIVE_YEARS_IN_DAYS, Calendar, date_dimension
from haulhouse.warehouse.facts import fact_with_date_attributes


def _read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Extract(spark, data_dir)["shipments"]


def _read_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.departures(_read_shipments(spark, data_dir))


# Routes and locations


def route_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planned average speed of each route."""
    speed = F.try_divide("distance_km", "planned_hours").alias("planned_kmh")
    return Extract(spark, data_dir)["routes"].select(
        "route_id", F.col("distance_km").alias("km"), speed
    )


def route_destination_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each route's destination as a customer, a center or neither."""
    return views.route_destination_types(Extract(spark, data_dir)).drop("copies")


def route_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin and destination regions of each route."""
    return views.route_lanes(Extract(spark, data_dir))


def route_origin_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route with every center at its origin, or with null if there is none."""
    extract = Extract(spark, data_dir)
    join_condition = F.col("origin_id") == F.col("location_id")
    return (
        extract["routes"]
        .join(extract["centers"], join_condition, "left")
        .select("route_id", "center_id")
    )


def center_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address of each center that has a matching location."""
    extract = Extract(spark, data_dir)
    center_locations = extract["centers"].join(extract["locations"], "location_id")
    return center_locations.select(
        "center_id", label("center_name"), label("address"), label("city")
    )


def center_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers at each center's location by customer type, omitting centers with none."""
    extract = Extract(spark, data_dir)
    by_location = extract["freight_customers"].groupBy(
        "location_id", label("customer_type")
    )
    customer_counts = by_location.agg(F.count("*").alias("customers"))
    return (
        extract["centers"]
        .join(customer_counts, "location_id")
        .select("center_id", "customer_type", "customers")
    )


def region_monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destination regions by leg count within each month. Ties share a rank and leave gaps."""
    extract = Extract(spark, data_dir)
    legs = extract["shipment_routes"].join(
        views.route_destinations(extract), "route_id"
    )
    return (
        views.departures(extract["shipments"])
        .join(legs, "shipment_id")
        .groupBy(
            clock.year_month("departed_at").alias("year_month"), "destination_region"
        )
        .agg(F.count("*").alias("legs"))
        .withColumn(
            "region_rank",
            F.rank().over(Window.partitionBy("year_month").orderBy(F.desc("legs"))),
        )
    )


# Shipment-level queries


def shipments_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments whose status exactly matches ``UNDER_WAY``."""
    in_transit = _read_shipments(spark, data_dir).filter(F.col("status") == UNDER_WAY)
    return in_transit.select("shipment_id", "plate", "departed_at", "planned_arrival")


def booking_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked shipments sorted by planned departure, nulls last."""
    bookings = _read_shipments(spark, data_dir).filter(F.col("status") == BOOKED)
    sorted_bookings = bookings.orderBy(
        F.asc_nulls_last("planned_departure"), "shipment_id"
    )
    return sorted_bookings.select("shipment_id", "customer_id", "plate")


def weighed_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments with a non-null departure time and weight."""
    with_weight = _read_departures(spark, data_dir).filter(F.isnotnull("weight_tons"))
    return with_weight.select("shipment_id", "departed_at", "weight_tons")


def light_loads_paying_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments under one tonne that paid tolls, the best candidates for load consolidation."""
    weight = F.col("weight_tons")
    light_loads = _read_shipments(spark, data_dir).filter(
        (weight >= 0) & (weight < 1) & (F.col("toll_cost") > 0)
    )
    return light_loads.select("shipment_id", "weight_tons", "toll_cost")


def shipment_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to the names of its cargo types, dropping unmatched cargo types."""
    extract = Extract(spark, data_dir)
    cargo = extract["shipment_cargo"].join(views.cargo_names(extract), "cargo_type_id")
    return (
        extract["shipments"]
        .join(cargo, "shipment_id")
        .select("shipment_id", "customer_id", "cargo_name")
    )


def printed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each shipment's weight for reports, without insignificant zeros."""
    return _read_shipments(spark, data_dir).select(
        "shipment_id", format_plain_number("weight_tons").alias("weight")
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed wall-clock hours from each shipment's departure to its arrival."""
    hours = clock.elapsed_hours("departed_at", "arrived_at")
    return _read_shipments(spark, data_dir).select("shipment_id", hours.alias("hours"))


def shipment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each shipment's toll, fuel and other costs, treating nulls as 0."""
    return _read_shipments(spark, data_dir).select(
        "shipment_id", total_cost().cast(MONEY_TYPE).alias("total_cost")
    )


def fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price per litre for each shipment that used fuel, rounded half away from zero to 2 decimals."""
    price = F.round(
        F.col("fuel_cost").cast("decimal(19,0)") / F.col("fuel_used"), 2
    ).cast(MONEY_TYPE)
    with_fuel_usage = _read_shipments(spark, data_dir).filter(F.col("fuel_used") > 0)
    return with_fuel_usage.select("shipment_id", price.alias("price_per_litre"))


def spare_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shipment's unused vehicle capacity in kilograms and the percentage of capacity used."""
    extract = Extract(spark, data_dir)
    weight = F.col("weight_tons")
    capacity = F.col("capacity_tons")
    shipment_vehicles = extract["shipments"].join(extract["vehicles"], "plate")
    return shipment_vehicles.select(
        "shipment_id",
        ((capacity - weight) * 1000).cast("long").alias("spare_kg"),
        F.try_divide((weight * 100).cast("double"), capacity.cast("double")).alias(
            "percent_used"
        ),
    )


def departure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, quarter and month of each departure."""
    parts = {"year": F.year, "quarter": F.quarter, "month": F.month}
    return _read_departures(spark, data_dir).select(
        "shipment_id", *(f("departed_at").alias(n) for n, f in parts.items())
    )


def departure_day_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Spanish weekday and month names of each departure, as shown on documents."""
    return _read_departures(spark, data_dir).select(
        "shipment_id",
        clock.weekday_name("departed_at").alias("weekday_name"),
        clock.month_name("departed_at").alias("month_name"),
    )


def warehouse_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last load date whose calendar covers each departure, and the days left as of the extract date."""
    last_day = F.date_add(clock.to_date("departed_at"), FIVE_YEARS_IN_DAYS - 1)
    days_left = F.datediff(last_day, clock.date_literal(EXTRACT_DAY))
    return _read_departures(spark, data_dir).select(
        "shipment_id", *alias_columns(last_load_date=last_day, days_left=days_left)
    )


# Departures over time


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per day."""
    by_day = _read_departures(spark, data_dir).groupBy(
        clock.to_date("departed_at").alias("departure_date")
    )
    return by_day.agg(F.count("*").alias("departures"))


def monthly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per month, keyed by both ``yyyy-MM`` and ``yyyyMM``."""
    year_month = clock.year_month("departed_at")
    keys = [
        year_month.alias("year_month"),
        F.replace(year_month, F.lit("-")).alias("month_key"),
    ]
    return (
        _read_departures(spark, data_dir)
        .groupBy(*keys)
        .agg(F.count("*").alias("departures"))
    )


def departures_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per month, sorted like the star schema reports: by year, then alphabetically by month name."""
    keys = [
        F.year("departed_at").alias("year"),
        clock.month_name("departed_at").alias("month_name"),
    ]
    departure_counts = (
        _read_departures(spark, data_dir)
        .groupBy(*keys)
        .agg(F.count("*").alias("departures"))
    )
    return departure_counts.orderBy("year", "month_name")


def departures_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures within the warehouse calendar by year and day of the week."""
    dim_date = F.broadcast(date_dimension(Calendar(EXTRACT_DAY).dates(spark)))
    departures = _read_shipments(spark, data_dir).join(
        dim_date, clock.to_date("departed_at") == F.col("date")
    )
    return departures.groupBy("year", "weekday_name").agg(
        F.count("*").alias("departures")
    )


def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by month and arrival outcome: ``late``, ``on_time`` or ``unknown``."""
    is_late = F.col("arrived_at") > F.col("planned_arrival")
    outcome = F.when(is_late, "late").when(~is_late, "on_time").otherwise("unknown")
    keys = [
        clock.year_month("departed_at").alias("year_month"),
        outcome.alias("outcome"),
    ]
    return (
        _read_departures(spark, data_dir)
        .groupBy(*keys)
        .agg(F.count("*").alias("departures"))
    )


def quarterly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fact table's total cost by quarter, vehicle type and customer type."""
    star = build_star_from_extract(spark, data_dir, FACT_SHIPMENT)
    return (
        fact_with_date_attributes(star)
        .join(star["dim_vehicle"], "vehicle_key")
        .join(star["dim_customer"], "customer_key")
        .groupBy("year", "quarter", "vehicle_type", "customer_type")
        .agg(F.sum("total_cost").cast(MONEY_TYPE).alias("total_cost"))
    )


# Vehicles and staff


def fleet_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles sorted by type, then by descending capacity. Null sorts as the highest value."""
    vehicles = Extract(spark, data_dir)["vehicles"].select(
        label("vehicle_type"), "capacity_tons", "plate"
    )
    return vehicles.orderBy(
        F.asc_nulls_last("vehicle_type"), F.desc_nulls_first("capacity_tons"), "plate"
    )


def vehicle_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fuel and toll costs per vehicle. A total is null if all of its inputs are null."""
    totals = (
        F.sum(F.col(cost).cast("decimal(19,0)")).cast(MONEY_TYPE).alias(cost)
        for cost in ("fuel_cost", "toll_cost")
    )
    return _read_shipments(spark, data_dir).groupBy("plate").agg(*totals)


def vehicle_mean_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trip hours per vehicle over shipments with both a departure and an arrival time."""
    hours = clock.elapsed_hours("departed_at", "arrived_at")
    return (
        _read_shipments(spark, data_dir)
        .groupBy("plate")
        .agg(F.avg(hours).alias("mean_hours"))
    )


def vehicle_first_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest departure date of each vehicle."""
    return (
        _read_shipments(spark, data_dir)
        .groupBy("plate")
        .agg(F.min(clock.to_date("departed_at")).alias("first_day"))
    )


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's full name and role."""
    return Extract(spark, data_dir)["workers"].select(
        "worker_id", full_name().alias("full_name"), label("crew_role")
    )


# Customers


def customer_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments by customer and status. Missing statuses form their own group."""
    return (
        _read_shipments(spark, data_dir)
        .groupBy("customer_id", label("status"))
        .agg(F.count("*").alias("shipments"))
    )


def occasional_customers(
    spark: SparkSession, data_dir: str, threshold: int = 5
) -> DataFrame:
    """Return customers with fewer than ``threshold`` shipments in total."""
    shipment_counts = (
        _read_shipments(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.count("*").alias("shipments"))
    )
    return shipment_counts.filter(F.col("shipments") < threshold)


def customer_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's shipments, non-null fuel costs and non-null toll costs."""
    counts = {
        "shipments": "*",
        "fuel_receipts": "fuel_cost",
        "toll_receipts": "toll_cost",
    }
    return (
        _read_shipments(spark, data_dir)
        .groupBy("customer_id")
        .agg(*(F.count(c).alias(n) for n, c in counts.items()))
    )


def customer_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct departure dates for each customer."""
    distinct_days = F.count_distinct(clock.to_date("departed_at"))
    return (
        _read_shipments(spark, data_dir)
        .groupBy("customer_id")
        .agg(distinct_days.alias("shipping_days"))
    )


def customer_cost_per_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's cost per tonne, or 0 if its total weight is null or not positive."""
    ratio = safe_divide(
        F.sum(total_cost()).cast(MONEY_TYPE), F.sum("weight_tons").cast(TONS_TYPE)
    )
    return (
        _read_shipments(spark, data_dir)
        .groupBy("customer_id")
        .agg(ratio.alias("cost_per_ton"))
    )


def customers_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per customer, sorted by each customer's earliest departure."""
    by_customer = _read_departures(spark, data_dir).groupBy("customer_id")
    customer_stats = by_customer.agg(
        F.count("*").alias("departures"), F.min("departed_at").alias("since")
    )
    return customer_stats.orderBy("since", "customer_id").drop("since")


def top_customers(spark: SparkSession, data_dir: str, ranks: int = 3) -> DataFrame:
    """Return each month's top customers by departure count, including ties."""
    by_month = _read_departures(spark, data_dir).groupBy(
        clock.year_month("departed_at").alias("year_month"), "customer_id"
    )
    departure_counts = by_month.agg(F.count("*").alias("departures"))
    return top_with_ties(
        departure_counts, ["year_month"], "departures", ranks, "customer_rank"
    )


# Change feed


def reported_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's raw departure string and its parsed timestamp, which is null if malformed."""
    records = deduplicate_records(Extract(spark, data_dir)["shipment_feed"])
    departed_at = clock.parse_minute("departed_at").alias("departed_at")
    return records.select("feed_id", label("departed_at", "sent_text"), departed_at)


def bookings_by_planned_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed inserts by numeric year and month of planned departure, skipping invalid timestamps."""
    inserts = deduplicate_records(Extract(spark, data_dir)["shipment_feed"], INSERT)
    year, month = (
        F.substring("planned_departure", start, length).cast("int")
        for start, length in ((1, 4), (6, 2))
    )
    valid_inserts = inserts.filter(clock.parse_minute("planned_departure").isNotNull())
    return valid_inserts.groupBy(year.alias("year"), month.alias("month")).agg(
        F.count("*").alias("bookings")
    )
