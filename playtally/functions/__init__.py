"""Column expressions shared by the plans, using only built-in Spark functions."""
