"""Data sources and sinks: topics, tables and the shared file system."""
