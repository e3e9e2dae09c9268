"""Generic DataFrame operators: reshaping, statistics, features, models,
diagnostics."""
