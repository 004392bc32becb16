"""Restartable streaming queries and the state they persist between micro-batches."""
