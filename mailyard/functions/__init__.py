"""Column expressions shared by the operators: payload fields, URIs, times, hashes, addresses."""
