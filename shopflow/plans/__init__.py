"""Whole jobs: each reads the raw tables under a folder and returns its result."""
