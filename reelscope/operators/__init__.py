"""Reusable DataFrame operators: star joins, grouped sums, top-k, shares."""
