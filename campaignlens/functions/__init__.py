"""Column expressions shared by the operators, all built from Spark built-in functions."""
