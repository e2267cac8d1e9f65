"""Subscriptions, raw feeds and their segments."""
