"""Fact layer: cleaned, split and joined events from the app and the shop."""
