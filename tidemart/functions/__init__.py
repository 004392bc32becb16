"""Column expressions for shop-local time, numeric strings, JSON payloads and names."""
