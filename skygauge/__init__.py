"""Ingest, validate and analyse readings from a weather-station network with Spark."""
