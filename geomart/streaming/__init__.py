"""Continuous landing of raw feeds with Structured Streaming."""
