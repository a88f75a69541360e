"""Windowing, count triggers and deduplication for Structured Streaming."""
