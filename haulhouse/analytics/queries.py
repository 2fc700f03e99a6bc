"""Entry points that run each analytics query against an extract."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.analytics import cargo, costs, customers, fleet, schedule
from haulhouse.defaults import EXTRACT_DAY
from haulhouse.model.star import FACT_SHIPMENT
from haulhouse.plans.refresh import build_star_from_extract
from haulhouse.sources.extract import Extract
from haulhouse.warehouse.calendar import Calendar


def fleet_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy days and hours per vehicle and warehouse calendar month, including idle vehicles and months."""
    return fleet.compute_monthly_utilization(
        Extract(spark, data_dir), Calendar(EXTRACT_DAY)
    )


def vehicle_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load factors and overload counts by vehicle type and month."""
    return fleet.load_factor(Extract(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per warehouse calendar day, for fleet sizing."""
    return fleet.compute_peak_concurrent_trips(
        Extract(spark, data_dir)["shipments"], Calendar(EXTRACT_DAY)
    )


def fuel_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments with unusually high fuel consumption per kilometre for their vehicle type."""
    return fleet.find_fuel_outliers(Extract(spark, data_dir))


def vehicle_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of shipments that use the same vehicle at the same time."""
    return schedule.find_double_bookings(Extract(spark, data_dir)["shipments"])


def vehicle_empty_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's idle time and number of empty repositioning moves between trips."""
    return schedule.empty_moves(Extract(spark, data_dir))


def backhaul_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inter-region trip to the next load on the reverse lane within 24 hours."""
    return schedule.match_backhauls(Extract(spark, data_dir))


def load_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate shipments with the same route and day into fewer vehicle loads to identify avoidable trips."""
    return schedule.consolidate_loads(Extract(spark, data_dir))


def route_plan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new planned hours for routes whose plan no longer matches the last year's trip durations."""
    return schedule.suggest_plan_revisions(
        Extract(spark, data_dir), Calendar(EXTRACT_DAY, days=365)
    )


def driver_rolling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main driver's daily hours, rolling seven-day hours and consecutive days worked."""
    return schedule.compute_driver_rolling_hours(Extract(spark, data_dir))


def cargo_volume_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate tonnes and cost by destination region and cargo type without double counting."""
    return cargo.allocate_cargo_volume(Extract(spark, data_dir))


def lane_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly freight per lane, with prior-month, same-month-last-year and year-to-date totals."""
    return cargo.compute_lane_monthly_trend(Extract(spark, data_dir))


def cargo_mix_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between cargo types shipped together."""
    return cargo.mine_association_rules(Extract(spark, data_dir))


def cost_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost cube (year, origin region, vehicle type, customer type) and save it alongside the star schema."""
    star = build_star_from_extract(spark, data_dir, FACT_SHIPMENT)
    return star.save("cost_cube", costs.cost_cube(star))


def route_toll_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and planned tolls by route and year to find stale estimates."""
    return costs.compute_toll_variance(Extract(spark, data_dir))


def customer_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time rate and exact delay percentiles by customer and year."""
    return customers.compute_on_time_delivery(Extract(spark, data_dir)["shipments"])


def customer_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by cost to serve and assign ABC classes."""
    return customers.assign_abc_classes(Extract(spark, data_dir)["shipments"])


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first shipment month."""
    return customers.compute_cohort_retention(Extract(spark, data_dir)["shipments"])


def customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer accounts whose names are within an edit distance of 1."""
    return customers.find_fuzzy_name_matches(
        Extract(spark, data_dir)["freight_customers"]
    )
