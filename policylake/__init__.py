"""Ingestion, storage and analysis of an insurer's policy, claim and premium events on Spark."""
