"""Compute kernels that run within a single task on a bounded batch of rows."""
