"""Column expressions for trade values and product codes, using built-in Spark functions."""
