"""Structured Streaming versions of the review table and its analyses."""
