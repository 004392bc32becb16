"""Skew-resistant DataFrame operators that keep work distributed when one key accounts for most rows."""
