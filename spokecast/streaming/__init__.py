"""Structured Streaming jobs for ingestion, scoring, model refitting and monitoring."""
