"""Estimates, forecasts, samples and scores built on the reconciled counts."""
