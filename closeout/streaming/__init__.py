"""Structured Streaming jobs. None uses a watermark, because late rows must never be dropped."""
