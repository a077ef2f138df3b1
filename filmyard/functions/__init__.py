"""Column expressions that use only built-in Spark functions (no UDFs)."""
