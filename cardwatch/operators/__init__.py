"""DataFrame operators: deduplication, joins, labels, ordering, sampling and profiles."""
