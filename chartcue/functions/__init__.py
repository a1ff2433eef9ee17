"""Column expressions for text, codes and timezone-naive timestamps, using only Spark built-ins."""
