"""Structured Streaming jobs for ingestion and the tables maintained incrementally alongside it.

Each `start_...` function takes a stream of message envelopes and returns the running query. The function
named after a job runs it on the archived topic in a data directory and returns the stored output.
"""
