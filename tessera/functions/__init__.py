"""Column expressions shared by the table and stream jobs."""
