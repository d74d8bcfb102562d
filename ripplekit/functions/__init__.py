"""Column expressions. All of them run inside Spark's generated code."""
