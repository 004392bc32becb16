"""Readers that load topics and stored tables as typed DataFrames."""
