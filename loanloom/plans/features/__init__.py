"""Per-loan repayment features, delinquency analyses and feature screening."""
