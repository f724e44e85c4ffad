"""Column expressions and executor-side NumPy helpers for image processing."""
