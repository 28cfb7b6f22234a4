"""Row-level expressions, all built from Spark SQL functions."""
