"""Column expressions for text, JSON and time. None of them runs Python on an executor."""
