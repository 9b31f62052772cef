"""Column expressions for JSON strings, date and time strings, and clinical codes."""
