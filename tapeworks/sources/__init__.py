"""Readers for stored tables and collector output files."""
