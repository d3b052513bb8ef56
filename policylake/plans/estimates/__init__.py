"""Approximate queries using sketches that accept a bounded error to avoid a shuffle."""
