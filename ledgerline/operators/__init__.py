"""DataFrame operators: cleaning, quality, metrics, trends, reports, profiling, defects."""
