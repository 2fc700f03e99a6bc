"""Entity resolution for customer accounts that belong to the same firm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.amounts import zero_if_null
from haulhouse.functions.text import is_empty
from haulhouse.model.table import Tables
from haulhouse.operators.combine import lookup_join
from haulhouse.operators.graph.contraction import connected_components


def identity_groups(source: Tables) -> DataFrame:
    """Group accounts linked directly or transitively by tax id or phone into firms, and add per-firm totals.

    Each account gets an edge only to the lowest account id with the same value, so a value shared by a million
    accounts produces a million edges rather than one per pair.
    """
    customers = source["freight_customers"]
    values = F.posexplode(F.array("tax_id", F.col("phone").cast("string"))).alias(
        "kind", "value"
    )
    identifiers = customers.select(F.col("customer_id").alias("src"), values).filter(
        ~is_empty("value")
    )
    min_account_ids = identifiers.groupBy("kind", "value").agg(
        F.min("src").alias("dst"), F.count("*").alias("accounts")
    )
    edges = lookup_join(
        identifiers, min_account_ids.filter(F.col("accounts") > 1), ["kind", "value"]
    )
    components = connected_components(
        customers.select(F.col("customer_id").alias("node")), edges
    )

    shipment_counts = (
        source["shipments"].groupBy(F.col("customer_id").alias("node")).count()
    )
    firms = (
        components.join(shipment_counts, "node", "left")
        .groupBy("cluster")
        .agg(
            F.min("node").alias("firm_id"),
            F.count("*").alias("firm_accounts"),
            zero_if_null(F.sum("count")).alias("firm_shipments"),
        )
    )
    return (
        lookup_join(components, firms, ["cluster"])
        .drop("cluster")
        .withColumnRenamed("node", "customer_id")
    )
