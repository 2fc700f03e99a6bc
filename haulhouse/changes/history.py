"""Build shipment history from the change feed. Results do not depend on record arrival order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.changes.feed import usable, version
from haulhouse.functions.amounts import FEED_TONS_TYPE, zero_if_null
from haulhouse.functions.clock import date_literal, to_date
from haulhouse.functions.text import label
from haulhouse.model.vocabulary import BOOKED, DELETE, UNDER_WAY
from haulhouse.operators.scan import after, before, with_window_aggregates
from haulhouse.warehouse.calendar import Calendar


def build_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of shipment statuses, with numbered versions spanning ``valid_from`` to ``valid_to``.

    An unchanged status does not create a version. A delete closes the current version without opening a new one.
    Ties on ``changed_at`` are resolved by the highest ``feed_id``.
    """
    exists = F.col("op") != DELETE
    state = F.struct(
        exists.alias("exists"), F.when(exists, label("status")).alias("status")
    )
    states = (
        usable(feed)
        .groupBy("shipment_id", "changed_at")
        .agg(F.max_by(state, "feed_id").alias("state"))
    )

    previous = before(F.max, F.struct("changed_at", "state"))
    with_previous = with_window_aggregates(
        states, ["shipment_id"], ["changed_at"], previous=previous
    )
    transitions = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    )
    periods = with_window_aggregates(
        transitions.select("shipment_id", "changed_at", "state.*"),
        ["shipment_id"],
        ["changed_at"],
        earlier_versions=before(F.sum, F.col("exists").cast("int")),
        valid_to=after(F.min, "changed_at"),
    )
    return periods.filter(F.col("exists")).select(
        "shipment_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        "status",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def compute_daily_backlog(feed: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute booked and in-transit shipment counts and in-transit tonnes at the end of each day in ``calendar``.

    The backlog is a running total of the deltas between each shipment's end-of-day states.
    This avoids generating a row per shipment for days on which its state is unchanged.
    """

    def has_status(status: str) -> Column:
        return (F.col("op") != DELETE) & (F.col("status") == status)

    measures = {
        "booked": F.when(has_status(BOOKED), 1),
        "under_way": F.when(has_status(UNDER_WAY), 1),
        "under_way_tons": F.when(has_status(UNDER_WAY), F.col("weight_tons")),
    }
    state = F.struct(
        *(zero_if_null(expr).alias(name) for name, expr in measures.items())
    )
    as_of_date = F.greatest(to_date("changed_at"), date_literal(calendar.first_day))
    end_of_day_states = (
        usable(feed)
        .filter(F.col("changed_at") < calendar.end)
        .groupBy("shipment_id", as_of_date.alias("as_of_date"))
        .agg(F.max_by(state, version()).alias("state"))
        .select("shipment_id", "as_of_date", "state.*")
    )

    # In both windows, each partition has at most one row per calendar day.
    shipment_window = Window.partitionBy("shipment_id").orderBy("as_of_date")
    deltas = end_of_day_states.withColumns(
        {
            name: F.col(name) - zero_if_null(F.lag(name).over(shipment_window))
            for name in measures
        }
    )
    return (
        deltas.unionByName(
            calendar.dates(feed.sparkSession, "as_of_date"), allowMissingColumns=True
        )
        .groupBy("as_of_date")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in measures))
        .withColumns(
            {name: F.sum(name).over(Window.orderBy("as_of_date")) for name in measures}
        )
        .withColumn("under_way_tons", F.col("under_way_tons").cast(FEED_TONS_TYPE))
    )
