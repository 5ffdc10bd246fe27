"""Report requests: the parameters of one statement run, validated up front."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

PERIOD_MONTHS = {"Yearly": 12, "Half-Yearly": 6, "Quarterly": 3, "Monthly": 1}


@dataclass(frozen=True)
class ReportRequest:
    """One statement request, applied to every company in the job.

    Periods come either from fiscal years (``first_year``..``last_year`` are the
    calendar years in which the wanted fiscal years start) or from a date range
    (``period_start``..``period_end``). Yearly periods over fiscal years are the
    fiscal years themselves, keyed by their names; every other layout is keyed
    ``p`` plus the period's end date.
    """

    first_year: int | None = 2021
    last_year: int | None = 2023
    period_start: dt.date | None = None
    period_end: dt.date | None = None
    periodicity: str = "Yearly"
    accumulated_values: bool = True
    include_default_book_entries: bool = True
    finance_book: str | None = None
    cost_centers: tuple[str, ...] = ()
    projects: tuple[str, ...] = ()
    dimensions: tuple[tuple[str, tuple[str, ...]], ...] = field(default_factory=tuple)
    level: int | None = None
    presentation_currency: str | None = None
    split_unclosed: bool = False

    def __post_init__(self):
        if self.periodicity not in PERIOD_MONTHS:
            raise ValueError(f"unknown periodicity {self.periodicity!r}")
        by_dates = self.period_start is not None or self.period_end is not None
        if by_dates:
            if self.period_start is None or self.period_end is None:
                raise ValueError("a date range needs both period_start and period_end")
            if self.period_start > self.period_end:
                raise ValueError("period_start is after period_end")
        else:
            if self.first_year is None or self.last_year is None:
                raise ValueError("a fiscal-year range needs first_year and last_year")
            if self.first_year > self.last_year:
                raise ValueError("first_year is after last_year")
        if self.level is not None and not 1 <= self.level <= 4:
            raise ValueError("level must be 1 to 4, or None for all levels")

    @property
    def by_date_range(self) -> bool:
        return self.period_start is not None

    @property
    def months(self) -> int:
        return PERIOD_MONTHS[self.periodicity]


def default_request(**changes) -> ReportRequest:
    """Fiscal years starting in 2021 to 2023, yearly, accumulated, default book included."""
    return ReportRequest(**changes)


def parse_level(text: str | None) -> int | None:
    """Parse a level as typed in a request: blank or ``All`` mean every level."""
    if text is None:
        return None
    value = text.strip()
    if value in ("", "All"):
        return None
    if not value.isdigit() or not 1 <= int(value) <= 4:
        raise ValueError(f"level must be 1 to 4 or All, not {text!r}")
    return int(value)
