"""Column expressions: text cleaning, dates, money arithmetic."""
