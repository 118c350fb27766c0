"""Host communication graph algorithms. Each iteration is materialized to shared storage to truncate lineage."""
