"""Operators: DataFrame-to-DataFrame steps for cleaning, reporting and checking."""
