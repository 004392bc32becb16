"""Dimension layer: product, user and code tables, kept up to date from the CDC stream."""
