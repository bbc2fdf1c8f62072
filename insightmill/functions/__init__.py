"""Column expressions and small array helpers shared across jobs."""
