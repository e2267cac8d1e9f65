"""Decoding messages into typed records."""
