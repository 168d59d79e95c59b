"""Enforcement log for the sites on the notice list."""
