"""Column-level helpers built on Spark's built-in expressions."""
