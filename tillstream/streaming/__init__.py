"""Structured Streaming jobs. None uses a watermark, so late events are never dropped."""
