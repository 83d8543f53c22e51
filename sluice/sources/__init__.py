"""Data sources: input tables, archive files, and the CSV and JSON files inside archives."""
