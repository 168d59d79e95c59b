"""Warehouse ingestion and export: extracts, documents, pages, dimensions and history."""
