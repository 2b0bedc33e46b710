"""Column expressions for time, money and risk scores."""
