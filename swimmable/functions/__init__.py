"""Column expressions for seasons, text parsing, geometric means and verdicts."""
