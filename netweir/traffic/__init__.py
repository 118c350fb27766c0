"""Reports on the ingested flow table: volumes, zones, conversations and suspicious patterns."""
