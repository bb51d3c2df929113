"""Generic DataFrame operators: cleaning, joins, aggregates, ordering, quality, graphs."""
