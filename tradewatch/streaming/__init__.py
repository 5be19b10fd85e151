"""Structured Streaming: the ingest of the trade topic and continuous feeds over it."""
