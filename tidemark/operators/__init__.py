"""Generic DataFrame operators: quality checks, statistics, ranking and time series."""
