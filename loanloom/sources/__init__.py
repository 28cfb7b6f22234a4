"""Data sources and sinks: landing zones, tables, CSV exports and databases."""
