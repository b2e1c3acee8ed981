"""Column expressions for geography and time, and their SQL registration."""
