"""Metric layer: counts and sums per event-time window."""
