"""Shared test helpers: synthetic data builders and reference implementations."""
