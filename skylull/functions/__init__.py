"""Column expressions: times, periods, codes, distances, paths and CSV text."""
