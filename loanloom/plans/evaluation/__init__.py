"""Evaluation of score performance, stability and calibration."""
