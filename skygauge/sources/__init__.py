"""Readers for the input tables and for directories of raw CSV files."""
