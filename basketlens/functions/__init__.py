"""Column expressions that use only Spark built-in functions and never trigger a job."""
