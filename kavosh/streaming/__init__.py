"""Structured Streaming versions of the feed and payload jobs."""
