"""Models that score policies, claims and customers."""
