"""Structured Streaming jobs over the feed of new and corrected order lines."""
