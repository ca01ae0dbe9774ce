"""Column expressions for monetary amounts, dates, numbers and strings."""
