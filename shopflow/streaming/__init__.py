"""Structured Streaming jobs over ad-click records and site actions."""
