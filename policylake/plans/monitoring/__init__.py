"""Monitoring for topics, message payloads and the stored event history."""
