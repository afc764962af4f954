"""NumPy and Arrow kernels that the corpus operators apply to one record batch at a time."""
