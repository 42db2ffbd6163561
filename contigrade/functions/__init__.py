"""Column expressions and distributed algorithms shared across jobs."""
