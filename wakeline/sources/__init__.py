"""Data sources: input table definitions and their landing directories."""
