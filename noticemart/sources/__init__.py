"""Readers for source tables and landed files, and writers for marts and report exports."""
