"""Publish events to topics and ingest them into an event store."""
