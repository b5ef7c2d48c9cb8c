"""Reporting periods as literal bounds, so date filters reach the scan as key ranges."""

from __future__ import annotations

import calendar
import datetime as dt


def add_months(day: str | dt.date, months: int) -> dt.date:
    """Same day ``months`` later (or earlier), clamped to the month's last day."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    total = d.year * 12 + d.month - 1 + months
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(d.day, last))


def key(d: dt.date) -> int:
    """yyyyMMdd integer of a date."""
    return d.year * 10000 + d.month * 100 + d.day


def trailing_window(ref_date: str, months: int = 12) -> tuple[dt.date, dt.date]:
    """(exclusive start, inclusive end) of the trailing ``months`` ending on ``ref_date``."""
    ref = dt.date.fromisoformat(ref_date)
    return add_months(ref, -months), ref


def trailing_month_keys(ref_date: str, months: int = 12) -> tuple[int, int]:
    """(exclusive, inclusive) yyyyMMdd bounds of accounting months whose first day is in the window."""
    lo, hi = trailing_window(ref_date, months)
    return key(lo), key(hi)


def trailing_month_labels(ref_date: str, months: int = 12) -> list[str]:
    """yyyy-MM labels of the accounting months whose first day lies in the trailing window."""
    lo, hi = trailing_window(ref_date, months)
    first = dt.date(lo.year, lo.month, 1)
    out = []
    for i in range(months + 2):
        m = add_months(first, i)
        if lo < m <= hi:
            out.append(f"{m.year:04d}-{m.month:02d}")
    return out
