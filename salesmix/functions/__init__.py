"""Column expressions that use Spark's built-in functions and never raise on malformed values."""
