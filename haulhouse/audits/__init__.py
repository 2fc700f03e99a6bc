"""Table-level data quality audits: constraints, plausibility, and rows dropped or duplicated in the star schema."""
