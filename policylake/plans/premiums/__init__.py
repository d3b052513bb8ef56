"""Billing, arrears and collections."""
