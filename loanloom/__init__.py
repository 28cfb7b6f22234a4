"""Retail-loan default risk on Spark, from raw CSV files to expected loss."""
