"""Structured Streaming jobs over the feed of late reports and corrections."""
