"""Date and timestamp expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "yyyy-MM-dd"
ISO_SECOND = "yyyy-MM-dd HH:mm:ss"


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_literal(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def midnight(value: str | dt.date) -> Column:
    """Start of a calendar day as a ``timestamp_ntz`` literal (folds to a constant)."""
    return F.lit(as_date(value).isoformat()).cast("timestamp_ntz")


def day_bounds(start: str | dt.date, end: str | dt.date) -> tuple[Column, Column]:
    """Timestamp bounds ``[start 00:00, end + 1 day 00:00)`` for a window of whole days."""
    return midnight(start), midnight(as_date(end) + dt.timedelta(days=1))


def run_window(run_date: str | dt.date, days: int = 10) -> tuple[dt.date, dt.date]:
    """The history window of a daily run: ``run_date - days`` to ``run_date - 1``."""
    r = as_date(run_date)
    return r - dt.timedelta(days=days), r - dt.timedelta(days=1)


def day_of(text: Column, fmt: str = ISO_DAY) -> Column:
    """Calendar day of a timestamp text: the part before the first space, parsed
    with ``fmt``; anything else (``NaT``, empty, other layouts) gives null."""
    return F.try_to_date(F.substring_index(text, " ", 1), fmt)
