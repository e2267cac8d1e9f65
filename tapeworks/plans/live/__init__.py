"""Streaming jobs that incrementally update output tables from the input tables."""
