"""Sales analytics: totals, rankings, trends, basket analysis and approximate aggregates."""
