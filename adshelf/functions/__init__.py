"""Column expressions and date arithmetic. All expressions use built-in Spark functions, with no UDFs."""
