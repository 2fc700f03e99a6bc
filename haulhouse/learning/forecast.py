"""Weekly tonnage forecasts by destination region."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import clock, alias_columns
from haulhouse.functions.amounts import TONS_TYPE, zero_if_null
from haulhouse.model import views
from haulhouse.model.table import Tables
from haulhouse.sources.scratch import materialize

_WEEKS_PER_YEAR = 52
_WEEKS_PER_SEASON_CYCLE = 365.25 / 7

# Half-life of the exponential decay used to compute each region's share.
_HALF_LIFE_WEEKS = 52

# Half-width of the moving average that smooths the prior year's weekly totals.
_NEIGHBOUR_WEEKS = 2

# Pseudo-count of zero-growth weeks that regularises the growth estimate.
_STEADY_WEEKS = 1

# Weight, in weeks, of the recent level in the prior-year average. Acts as a fallback when that window has no data.
_LEVEL_WEIGHT = 0.02


def forecast_regional_tonnage(
    source: Tables, start: date, horizon_weeks: int = 12
) -> DataFrame:
    """Return ``forecast_tons`` by destination region for ``horizon_weeks`` from ``start``, using earlier departures.

    Actual tonnage and tonnage from 52 weeks earlier are included for comparison. Regional series are too noisy
    to estimate a trend, so the total is forecast and allocated top-down by each region's recent share.
    """
    weekly = materialize(_aggregate_weekly_tons(source, start))
    history = weekly.filter(F.col("week") < 0).withColumn(
        "tons", F.col("tons").cast("double")
    )
    past_totals = np.zeros(2 * _WEEKS_PER_YEAR)
    for week, tons in (
        history.filter(F.col("week") >= -len(past_totals))
        .groupBy("week")
        .sum("tons")
        .collect()
    ):
        past_totals[week] = tons

    last_week = history.agg(F.max("week")).first()[0]
    weighted_tons = F.sum(
        F.col("tons")
        * F.pow(0.5, (F.lit(last_week) - F.col("week")) / _HALF_LIFE_WEEKS)
    )
    share = weighted_tons / F.lit(history.agg(weighted_tons).first()[0])
    totals = F.posexplode(
        F.lit(_forecast_weekly_totals(past_totals, horizon_weeks))
    ).alias("week", "total")
    forecast = (
        history.groupBy("destination_region")
        .agg(share.alias("share"))
        .select("*", totals)
    )
    prior_year = weekly.select(
        "destination_region",
        *alias_columns(week=F.col("week") + _WEEKS_PER_YEAR, tons_then="tons")
    )
    return (
        forecast.join(weekly, ["destination_region", "week"], "left")
        .join(prior_year, ["destination_region", "week"], "left")
        .select(
            "destination_region",
            F.date_add(clock.date_literal(start), F.col("week") * 7).alias(
                "week_start"
            ),
            zero_if_null("tons").cast(TONS_TYPE).alias("actual_tons"),
            zero_if_null("tons_then").cast(TONS_TYPE).alias("last_year_tons"),
            F.greatest(F.col("total") * F.col("share"), F.lit(0.0)).alias(
                "forecast_tons"
            ),
        )
    )


def _aggregate_weekly_tons(source: Tables, start: date) -> DataFrame:
    """Sum tonnage by non-null region and ``week`` offset from ``start``, counting each shipment once per region."""
    routes = views.route_destinations(source).filter(F.isnotnull("destination_region"))
    regions = (
        source["shipment_routes"]
        .join(routes, "route_id")
        .select("shipment_id", "destination_region")
        .distinct()
    )
    week = F.floor(
        F.datediff(clock.to_date("departed_at"), clock.date_literal(start)) / 7
    ).cast("int")
    return (
        views.departures(source["shipments"])
        .filter(F.col("weight_tons") > 0)
        .join(regions, "shipment_id")
        .groupBy("destination_region", week.alias("week"))
        .agg(F.sum("weight_tons").alias("tons"))
    )


def _forecast_weekly_totals(past_totals: np.ndarray, horizon_weeks: int) -> list[float]:
    """Forecast by applying a linear trend to the smoothed prior-year totals. Handles any length of history.

    Weeks without shipments count as 0. Leading low-volume weeks are trimmed so outlier dates do not extend the history.
    """
    if not past_totals.any():
        return [0.0] * horizon_weeks
    history = past_totals[
        np.argmax(past_totals >= np.average(past_totals, weights=past_totals) / 10) :
    ]
    level = np.average(history, weights=np.arange(1, len(history) + 1))
    growth = (history[_WEEKS_PER_YEAR:].sum() + _STEADY_WEEKS * level) / (
        history[:-_WEEKS_PER_YEAR].sum() + _STEADY_WEEKS * level
    )
    past_weeks = np.arange(-len(history), 0)
    trend_origin = (
        history[:-_WEEKS_PER_YEAR]
        @ past_weeks[:-_WEEKS_PER_YEAR]
        / (history[:-_WEEKS_PER_YEAR].sum() or 1)
    )

    def trend(week: float) -> float:
        return 1 + (growth - 1) * (week - trend_origin) / _WEEKS_PER_YEAR

    def forecast_week(week: int) -> float:
        prior_year_week = week % _WEEKS_PER_SEASON_CYCLE - _WEEKS_PER_SEASON_CYCLE
        weights = np.clip(
            _NEIGHBOUR_WEEKS + 1 - abs(past_weeks - prior_year_week), 0, 1
        )
        smoothed = (history @ weights + _LEVEL_WEIGHT * level) / (
            weights.sum() + _LEVEL_WEIGHT
        )
        return (
            float(smoothed * trend(week) / trend(prior_year_week))
            if trend(week) > 0
            else 0.0
        )

    return [forecast_week(week) for week in range(horizon_weeks)]
