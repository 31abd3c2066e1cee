"""Column expressions. All use only Spark's built-in functions, so no rows are serialized to Python."""
