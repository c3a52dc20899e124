"""Row-level column functions. Each takes column names and returns a native Spark expression."""
