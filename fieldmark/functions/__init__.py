"""Column expressions for parsing, sampling, ensemble voting and metrics."""
