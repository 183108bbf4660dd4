"""Reusable DataFrame transforms built from Spark's own operators."""
