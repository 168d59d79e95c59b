"""Operational metrics for enforcement and the systems that run it. Days and months are in UTC."""
