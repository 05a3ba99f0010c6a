"""Column expressions: JSON admission and typed field access, SSE payloads, clocks."""
