"""Jobs that store, import, export and archive messages."""
