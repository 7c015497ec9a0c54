"""Column expressions for distances, timestamps, grid cells, addresses and speeds."""
