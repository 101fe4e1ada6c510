"""Batch jobs that write tables, reports and exports."""
