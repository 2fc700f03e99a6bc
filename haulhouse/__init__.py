"""Haulhouse: a road-freight data warehouse built from PySpark DataFrame jobs."""

__version__ = "0.1.0"
