"""Anomaly scoring that compares each shipment's duration, fuel use and costs with its peer group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns, record
from haulhouse.functions.amounts import zero_if_null
from haulhouse.functions.clock import elapsed_hours
from haulhouse.learning.features import add_route_and_vehicle_features
from haulhouse.model.table import Tables
from haulhouse.operators.combine import lookup_join
from haulhouse.sources.scratch import materialize

_PEER_GROUP_COLUMNS = ["vehicle_type", "distance_band"]

# Pseudo-count that shrinks small peer groups towards the distance band's baseline across all vehicle types.
_PRIOR_PEERS = 10

# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_NORMAL_SPAN = 3.29

# Lower bound on the spread, so a 5% difference has a z-score of at most 1 even in a low-variance group.
_MIN_SPREAD = 0.05

# Speed used to impute a missing distance from planned hours. These shipments form their own peer groups.
_ASSUMED_KMH = 60


def compute_anomaly_scores(source: Tables) -> DataFrame:
    """Return each shipment's ``anomaly_score``, its ``main_factor`` and the five component z-scores.

    Hours, litres and other costs are normalised per kilometre, fuel cost per litre, and tolls by the planned
    toll. Each metric is standardised within its peer group (same vehicle type and distance band) using the
    median and a percentile-based spread, which are robust to outliers. The score is the L2 norm of the
    z-scores; about 2 is typical. A metric that cannot be computed is null and does not contribute.
    """
    planned_hours = F.coalesce(
        "route_hours", elapsed_hours("planned_departure", "planned_arrival")
    )
    distance_km = F.coalesce(
        "distance_km", F.when(planned_hours > 0, planned_hours * _ASSUMED_KMH)
    )
    toll = F.col("toll_cost").cast("double")
    planned_toll = F.col("planned_toll")
    # Use asinh rather than log, because zero and negative values are among the anomalies to detect.
    metrics = {
        "hours": F.asinh(
            1000 * elapsed_hours("departed_at", "arrived_at") / distance_km
        ),
        "fuel": F.asinh(100.0 * F.col("fuel_used") / distance_km),
        "fuel_price": F.asinh(F.try_divide("fuel_cost", "fuel_used")),
        "toll": F.asinh(
            (toll - planned_toll) / F.greatest(F.abs(planned_toll), F.lit(1))
        ),
        "other_cost": F.asinh(F.col("other_cost") / distance_km),
    }
    observations = materialize(
        add_route_and_vehicle_features(source["shipments"], source).select(
            "shipment_id",
            "vehicle_type",
            F.floor(F.log2("distance_km")).alias("distance_band"),
            *alias_columns(**metrics),
        )
    )
    with_baselines = observations
    for level, group_keys in {
        "close": _PEER_GROUP_COLUMNS,
        "wide": _PEER_GROUP_COLUMNS[1:],
    }.items():
        baselines = observations.groupBy(*group_keys).agg(
            *(_baseline_stats(name).alias(f"{level}_{name}") for name in metrics)
        )
        with_baselines = lookup_join(with_baselines, materialize(baselines), group_keys)

    deviations = with_baselines.select(
        "shipment_id",
        *(_deviation(name).alias(f"{name}_deviation") for name in metrics),
    )
    magnitudes = {name: F.abs(f"{name}_deviation") for name in metrics}
    max_deviation = F.greatest(
        *(
            F.when(z > 0, record(size=z, name=F.lit(name)))
            for name, z in magnitudes.items()
        )
    )
    return deviations.select(
        "shipment_id",
        F.sqrt(sum(zero_if_null(z * z) for z in magnitudes.values())).alias(
            "anomaly_score"
        ),
        max_deviation["name"].alias("main_factor"),
        *deviations.columns[1:],
    )


def _baseline_stats(metric: str) -> Column:
    quantiles = F.percentile_approx(metric, [0.05, 0.5, 0.95], 1000)
    spread = F.greatest(
        (quantiles[2] - quantiles[0]) / _NORMAL_SPAN, F.lit(_MIN_SPREAD)
    )
    return record(peers=F.count(metric), median=quantiles[1], spread=spread)


def _deviation(metric: str) -> Column:
    peer_stats = F.col(f"close_{metric}")
    prior_stats = F.col(f"wide_{metric}")
    peer_weight = peer_stats["peers"] / (peer_stats["peers"] + _PRIOR_PEERS)
    median = (
        peer_weight * peer_stats["median"] + (1 - peer_weight) * prior_stats["median"]
    )
    return (F.col(metric) - median) / (
        peer_stats["spread"] ** peer_weight * prior_stats["spread"] ** (1 - peer_weight)
    )
