"""Monitoring feed health and capture quality."""
