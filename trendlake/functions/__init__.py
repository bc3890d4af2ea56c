"""Column expressions that use only Spark SQL built-ins and are independent of the session time zone."""
