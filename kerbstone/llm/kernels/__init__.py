"""NumPy and Arrow kernels that operators run within a single task, on one size-limited batch of rows."""
