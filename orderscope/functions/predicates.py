"""Row predicates shared by the reports.

Missing values are SQL NULL.  Denylists compare exact text and are
null-safe: a NULL value is *not* a denied value, so ``not_denied`` keeps it,
unlike a plain ``NOT IN`` which would silently drop it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(*columns: str | Column) -> Column:
    """True where every named column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & _col(c).isNotNull()
    return cond


def not_denied(column: str | Column, denylist: Iterable[str]) -> Column:
    """True unless the value is in the denylist; NULL values pass."""
    values = list(denylist)
    if not values:
        return F.lit(True)
    return F.coalesce(~_col(column).isin(values), F.lit(True))


def ntz_literal(value: datetime | date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def period_bounds(year: int, month: int | None = None) -> tuple[datetime, datetime]:
    """First instant of a calendar year or month and the first instant after it."""
    if month is None:
        return datetime(year, 1, 1), datetime(year + 1, 1, 1)
    start = datetime(year, month, 1)
    end = datetime(year + 1, 1, 1) if month == 12 else datetime(year, month + 1, 1)
    return start, end


def in_period(column: str | Column, year: int, month: int | None = None) -> Column:
    """True where a wall-clock timestamp lies in the year (or month).

    Written as a half-open range on the typed column so that Parquet receives
    it as pushed filters and row groups outside the range are skipped.
    NULL timestamps never match.
    """
    start, end = period_bounds(year, month)
    c = _col(column)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))


def in_range(column: str | Column, start: datetime, end: datetime) -> Column:
    c = _col(column)
    return (c >= ntz_literal(start)) & (c < ntz_literal(end))
