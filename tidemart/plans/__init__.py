"""Data warehouse jobs, organized as one package per layer."""
