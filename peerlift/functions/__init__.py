"""Column expressions for the row-level business rules shared by all jobs."""
