"""Joins, rankings and running sums that handle skewed keys."""
