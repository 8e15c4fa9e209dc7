"""Vectorized NumPy kernels that the operators apply to each Arrow batch within a task."""
