"""Reporting on online copyright enforcement with Apache Spark."""

from noticemart.periods import Period
from noticemart.settings import Settings

__all__ = ["Period", "Settings"]
