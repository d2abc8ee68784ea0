"""Column expressions and the demand calendar, all built from Spark built-ins."""
