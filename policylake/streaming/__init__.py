"""Structured Streaming jobs. None sets a watermark, as events arriving years late must be kept."""
