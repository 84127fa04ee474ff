"""Column expressions. All are built-in Spark functions; no Python runs on the executors."""
