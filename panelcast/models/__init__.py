"""Fit, tune, score and explain the forecast models with MLlib."""
