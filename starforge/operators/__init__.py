"""Generic DataFrame operators: statistics, imputation, reshaping, keys, quality checks."""
