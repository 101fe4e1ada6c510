"""Crash-safe writers that never delete existing data."""
