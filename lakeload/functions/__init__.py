"""Column-level helpers: exact comparison, audit stamps and key expressions."""
