"""Parse raw text into typed order lines, and audit the rows and values that cleaning discards."""
