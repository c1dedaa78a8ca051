"""Column expressions that use only Spark built-ins and return null on malformed input instead of raising."""
