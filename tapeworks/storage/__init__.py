"""Folders and tables with crash-safe writes on any Hadoop file system."""
