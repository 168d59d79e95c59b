"""Incrementally update stored tables from incoming files with Structured Streaming."""
