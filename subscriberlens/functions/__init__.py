"""Column expressions and statistics built from Spark's own functions."""
