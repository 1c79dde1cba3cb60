"""Operators for preparing text and embedding corpora."""
