"""Operators: DataFrame-to-DataFrame building blocks of a profile."""
