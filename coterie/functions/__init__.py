"""Column expressions for ids, timestamps and text report formats."""
