"""DataFrame operators: each takes and returns DataFrames and runs as Spark jobs."""
