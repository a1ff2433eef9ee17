"""Identify hospital visits that are ready for billing coding, based on their note change log."""

from chartcue.config import PINNED_RUN, ReportConfig

__all__ = ["PINNED_RUN", "ReportConfig"]
