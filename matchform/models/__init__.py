"""Fitting, scoring and evaluating the prediction models."""
