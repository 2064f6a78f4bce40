"""Column expressions shared across jobs."""
