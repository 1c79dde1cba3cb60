"""Typed table readers, declared schemas and run-scoped writers."""
