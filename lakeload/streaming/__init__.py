"""Structured Streaming loaders: feed files and daily batches as they arrive."""
