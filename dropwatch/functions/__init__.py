"""Scalar column expressions: dates, zones, text clean-up and flags."""
