"""Business rules that the jobs take as parameters.

Jobs use the ``as_of`` date instead of the system clock, so they can be rerun for any date.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, time
from typing import Literal

# Default reporting date.
DEFAULT_AS_OF = date(2026, 2, 26)

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(7)

IdMatch = Literal["entry", "substring"]


def shift_months(day: date, months: int) -> date:
    """Shift a date by ``months``, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class WorkCalendar:
    """Working days (Sunday is 0) and business hours in wall-clock time. Holidays are ignored."""

    working_days: tuple[int, ...] = (SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY)
    opens: time = time(9)
    closes: time = time(18)

    def __post_init__(self) -> None:
        if not self.working_days or not set(self.working_days) <= set(range(7)):
            raise ValueError(
                "working_days must name days from 0 (Sunday) to 6 (Saturday)"
            )
        if self.opens >= self.closes:
            raise ValueError("a working day must open before it closes")


@dataclass(frozen=True)
class ScoringRules:
    """Selection criteria and thresholds for lead scoring.

    ``id_match`` controls how a lead is matched in an ID list: by exact entry or by substring.
    ``clamp_early_responses`` reports 0 instead of negative hours for replies before opening time.
    ``one_row_per_lead`` deduplicates leads in multiple ID lists, keeping the longest chain.
    """

    as_of: date = DEFAULT_AS_OF
    product: str = "product_a"
    calendar: WorkCalendar = WorkCalendar()
    sla_hours: int = 4
    excellent_hours: int = 2
    stale_after_days: int = 1
    overdue_days: int = 5
    sale_bonus: int = 5
    id_match: IdMatch = "entry"
    clamp_early_responses: bool = False
    one_row_per_lead: bool = False

    @property
    def month_start(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def next_month_start(self) -> date:
        return shift_months(self.month_start, 1)


@dataclass(frozen=True)
class StagingRules:
    """Lookback window and profit rules for the lead staging table.

    A private lead's account profit counts once per opportunity unless ``count_profit_once`` is set.
    """

    as_of: date = DEFAULT_AS_OF
    months_back: int = 6
    count_profit_once: bool = False

    @property
    def first_day(self) -> date:
        return shift_months(self.as_of.replace(day=1), -self.months_back)


@dataclass(frozen=True)
class BillingRules:
    """Rules for which billing lines count as recurring revenue and which months a run refreshes.

    A line counts once per sales record of its customer unless ``count_lines_once`` is set.
    """

    as_of: date = DEFAULT_AS_OF
    earliest_date: date = date(2024, 12, 1)
    history_months: int = 12
    refresh_months: int = 7
    customer_types: tuple[str, ...] = ("pbx", "product_type_b")
    settled_invoice_num: int = 4
    churn_lookback_months: int = 2
    count_lines_once: bool = False

    @property
    def read_from(self) -> date:
        """The earliest invoice date to read, which is not necessarily the start of a month."""
        return max(self.earliest_date, shift_months(self.as_of, -self.history_months))

    @property
    def first_owned_month(self) -> date:
        """The first month start on or after ``as_of`` minus ``refresh_months``."""
        cutoff = shift_months(self.as_of, -self.refresh_months)
        return cutoff if cutoff.day == 1 else shift_months(cutoff.replace(day=1), 1)


@dataclass(frozen=True)
class Holdout:
    """Time-based split: train on data before ``cutoff`` and test on the following ``months``."""

    cutoff: date = date(2025, 11, 1)
    months: int = 3

    def __post_init__(self) -> None:
        if self.cutoff.day != 1:
            raise ValueError("the cutoff must be the first day of a month")

    @property
    def end(self) -> date:
        return shift_months(self.cutoff, self.months)
