"""Reusable DataFrame -> DataFrame steps shared by the bank, power and repository plans."""
