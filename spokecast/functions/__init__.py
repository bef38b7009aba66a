"""Column expressions that run in Spark's generated code and do not trigger jobs."""
