"""Batch change data capture (CDC) jobs that merge the change feed into stored tables and build shipment history."""
