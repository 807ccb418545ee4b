"""Extraction models that are trained and applied natively in Spark."""
