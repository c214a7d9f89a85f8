"""Models fitted to the curated readings using aggregations and Spark ML."""
