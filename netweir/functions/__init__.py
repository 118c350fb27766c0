"""Column expressions for timestamps, IP addresses, random sampling and the wire format."""
