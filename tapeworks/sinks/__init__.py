"""Sinks for messages and records: raw store, typed tables, archive and exports."""
