"""Generic DataFrame operators: deduplication, labels, joins, windows and checks."""
