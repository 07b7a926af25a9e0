"""Column expressions used across the jobs. Every function returns a native Spark ``Column``."""
