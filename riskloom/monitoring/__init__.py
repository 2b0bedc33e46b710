"""Drift, model performance and service metrics."""
