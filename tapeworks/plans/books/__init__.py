"""Rebuilding and auditing order books."""
