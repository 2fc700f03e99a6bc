"""Common lookup and aggregation queries. Each is short and can serve as a template for custom queries."""
