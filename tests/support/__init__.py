"""Synthetic table builders and independent reference implementations for verifying job output."""
