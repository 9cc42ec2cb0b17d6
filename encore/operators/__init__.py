"""Reusable DataFrame operators: relational helpers, name matching, graphs, sketches, checks."""
