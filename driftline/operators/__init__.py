"""Operators: DataFrame-to-DataFrame transforms that work on batch and stream input."""
