"""Column expressions and NumPy helpers for processing Arrow batches on executors."""
