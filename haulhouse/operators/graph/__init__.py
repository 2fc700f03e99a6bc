"""Iterative graph algorithms built on joins and aggregations. Only convergence checks collect to the driver."""
