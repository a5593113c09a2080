"""Column expressions for events, timestamps and JSON values, using Spark's built-in functions."""
