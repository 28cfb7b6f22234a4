"""Feature encoding, default and loss model training, loan scoring and explainability."""
