"""Data sources: input tables, the news topic and JSON Lines directories."""
