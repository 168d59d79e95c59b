"""Analyses not covered by the standard reports: distinct peer counts, tail latencies, clustering and predictions."""
