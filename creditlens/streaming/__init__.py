"""Structured Streaming jobs over the stream of filing deliveries."""
