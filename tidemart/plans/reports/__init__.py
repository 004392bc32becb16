"""Batch reports on sales, products and customers."""
