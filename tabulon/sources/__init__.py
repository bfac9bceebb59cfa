"""Loading and writing tables."""
