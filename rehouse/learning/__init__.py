"""Data quality rules and lightweight models learned from the data using aggregations."""
