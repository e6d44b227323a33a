"""Log how much input a job dropped."""

from __future__ import annotations

import logging

log = logging.getLogger("curbflow")


def log_dropped_count(count: int, description: str) -> None:
    """Log a dropped count. Nonzero counts use WARNING so they appear without logging configured."""
    log.log(logging.WARNING if count else logging.INFO, "%d %s", count, description)
