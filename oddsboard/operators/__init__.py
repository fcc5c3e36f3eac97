"""DataFrame-to-DataFrame operators: cleaning, pivot, blend, scoring, ranking, joins, views."""
