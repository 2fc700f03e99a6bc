"""Table definitions for the source database, change feed and star schema, plus their domain constants."""
