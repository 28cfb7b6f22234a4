"""Ingestion of delivered CSV files into string-typed raw tables, and data profiling."""
