"""Joins, window operations and graph algorithms that tolerate heavily skewed keys."""
