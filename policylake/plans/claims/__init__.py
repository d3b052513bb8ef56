"""Claim handling, screening, reserving and pricing."""
