"""Column expressions shared by the operators: exact text and number
parsing, byte-key ranges, cell version order, UTC time buckets and schema
notations."""
