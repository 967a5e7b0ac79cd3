"""Column expressions: Bronze text forms, SHA-256 row fingerprints and lenient parsers."""
