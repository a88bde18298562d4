"""Column expressions, and the small numeric solvers that run on aggregated summaries."""
