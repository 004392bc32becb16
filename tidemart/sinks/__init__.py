"""Idempotent writers for topics and keyed tables, safe against batch replays."""
