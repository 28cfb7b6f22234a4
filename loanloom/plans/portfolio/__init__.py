"""Score publishing, scheduled runs and expected-loss reports."""
