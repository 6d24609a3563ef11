"""Column expressions for text, numbers and timestamps. Bad input returns null and never raises."""
