"""Six business reports, each implemented on both the normalised tables and the star schema.

The two versions of a report are not expected to match: the star schema excludes shipments that fail a dimension
lookup and duplicates routes with shared endpoints. ``haulhouse.audits.reconcile`` explains the differences.
"""
