"""A streaming warehouse for an online shop, built on PySpark."""
