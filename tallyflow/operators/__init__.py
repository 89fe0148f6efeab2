"""DataFrame operators: allow-list filters, joins and co-groups, aggregates, ranking."""
