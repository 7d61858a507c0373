"""Column expressions: exact sums, time arithmetic and the wire format."""
