"""Health monitoring for topics and their consumers."""
