"""Column expressions for post text, timestamps, coordinates and scores."""
