"""Column expressions for exact rates, timezone-naive timestamps, text and HTML."""
