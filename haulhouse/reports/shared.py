"""Final report aggregations shared by both data models. Nulls sort as the highest value."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.amounts import MONEY_TYPE, TONS_TYPE, safe_divide
from haulhouse.model.vocabulary import MAIN_DRIVER

UNDERUSED_THRESHOLD_DAYS = 5
TOP_ROUTE_RANKS = 5


@dataclass(frozen=True)
class ReportOptions:
    """Report parameters: the crew role to evaluate, the underuse threshold in days, and the route rank cutoff."""

    role: str = MAIN_DRIVER
    below_days: int = UNDERUSED_THRESHOLD_DAYS
    ranks: int = TOP_ROUTE_RANKS


def tons_by_region_and_cargo(loads: DataFrame) -> DataFrame:
    """Sum ``weight_tons`` by ``destination_region`` and ``cargo_name``, heaviest first within each region."""
    return (
        loads.groupBy("destination_region", "cargo_name")
        .agg(F.sum("weight_tons").cast(TONS_TYPE).alias("total_tons"))
        .orderBy(
            F.asc_nulls_last("destination_region"), F.desc_nulls_first("total_tons")
        )
    )


def hours_by_driver_and_route(
    legs: DataFrame, planned: Column, actual: Column, units_per_hour: int
) -> DataFrame:
    """Average the planned, actual and overrun hours by ``driver`` and ``route_name``, largest overrun first per driver.

    Each average ignores nulls independently. Durations are summed exactly and divided once, so the result
    does not depend on row order.
    """

    def mean_hours(duration: Column) -> Column:
        return F.try_divide(
            F.sum(duration).cast("double"), F.count(duration) * units_per_hour
        )

    return (
        legs.groupBy("driver", "route_name")
        .agg(
            mean_hours(planned).alias("avg_planned_hours"),
            mean_hours(actual).alias("avg_actual_hours"),
            mean_hours(actual - planned).alias("avg_overrun_hours"),
        )
        .orderBy(F.asc_nulls_last("driver"), F.desc_nulls_first("avg_overrun_hours"))
    )


def cost_per_ton_by_center(costs: DataFrame) -> DataFrame:
    """Sum ``cost`` and ``tons`` by ``center_name`` and compute the cost per tonne, highest first."""
    return (
        costs.groupBy("center_name")
        .agg(
            F.sum("cost").cast(MONEY_TYPE).alias("total_cost"),
            F.sum("tons").cast(TONS_TYPE).alias("total_tons"),
        )
        .withColumn("cost_per_ton", safe_divide("total_cost", "total_tons"))
        .orderBy(F.desc("cost_per_ton"))
    )
