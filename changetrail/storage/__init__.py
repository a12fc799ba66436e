"""Persistence for a job's published tables and for intermediate results on shared storage."""
