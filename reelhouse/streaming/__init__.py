"""Structured Streaming jobs over the rating-update feed."""
