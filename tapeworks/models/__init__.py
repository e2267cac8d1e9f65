"""Models fitted to recorded feeds using Spark aggregations and Spark ML."""
