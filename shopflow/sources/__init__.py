"""Readers for the raw tables, text logs and click streams."""
