"""Load raw text into typed client, loan and payment tables, with row-level reconciliation."""
