"""Column expressions for timestamps, numbers, text, JSON, HTML, PII and vectors."""
