"""Extract readers, table storage, CSV import and export, and materialization of intermediate results."""
