"""Continuous ingestion of deliveries with Structured Streaming."""
