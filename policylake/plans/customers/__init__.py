"""Customer holdings, activity and link analysis."""
