"""Parsers for the raw layouts and the stored tables."""
