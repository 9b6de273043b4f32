"""Column expressions using Spark's built-in functions. Each accepts a Column or a column name."""
