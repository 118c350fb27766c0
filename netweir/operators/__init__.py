"""Batch jobs that generate, encode, publish, validate and repair flow records."""
