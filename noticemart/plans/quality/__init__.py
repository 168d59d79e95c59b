"""Data quality checks for the completeness, freshness and plausibility of feeds and reports."""
