"""Analyses, reports and daily jobs of the bank, power and repository sources."""
