"""Column expressions that use only Spark built-ins and don't depend on the session time zone."""
