"""Models trained on historical shipments using Spark ML and distributed aggregations."""
