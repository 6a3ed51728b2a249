"""UTC date ranges that select the days a run processes."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Days:
    """A set of days stored as inclusive date ranges. `date.min` and `date.max` mean unbounded."""

    spans: tuple[tuple[date, date], ...]

    @classmethod
    def between(cls, first: date | None = None, last: date | None = None) -> Days:
        """Return the days from `first` to `last` inclusive. An omitted end is unbounded."""
        first, last = first or date.min, last or date.max
        if first > last:
            raise ValueError(f"the first day, {first}, lies after the last, {last}")
        return cls(((first, last),))

    @classmethod
    def of(cls, days: Iterable[date]) -> Days:
        """Return a set of exactly the given days, merging consecutive days into ranges."""
        spans: list[tuple[date, date]] = []
        for day in sorted(set(days)):
            first = spans.pop()[0] if spans and spans[-1][1] + ONE_DAY == day else day
            spans.append((first, day))
        return cls(tuple(spans))

    def __contains__(self, day: date) -> bool:
        return any(first <= day <= last for first, last in self.spans)

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __or__(self, other: Days) -> Days:
        return Days(self.spans + other.spans)

    @property
    def is_one_day(self) -> bool:
        """Whether the set contains exactly one day."""
        return len({day for span in self.spans for day in span}) == 1

    def without(self, days: Iterable[date]) -> Days:
        """Return a copy that excludes the given days."""
        spans, excluded_days = [], sorted(set(days))
        for first, last in self.spans:
            for day in excluded_days:
                if first <= day <= last:
                    spans.append((first, day - ONE_DAY))
                    first = day + ONE_DAY
            spans.append((first, last))
        return Days(tuple((first, last) for first, last in spans if first <= last))

    def whole_months(self) -> Days:
        """Return a copy with each range expanded to whole calendar months."""
        return Days(
            tuple(
                (
                    first.replace(day=1),
                    last.replace(day=monthrange(last.year, last.month)[1]),
                )
                for first, last in self.spans
            )
        )

    def cover_date(self, column: str) -> Column:
        """Return a predicate that restricts a date column to these days."""
        return self._cover(column, lit)

    def cover_instant(self, column: str) -> Column:
        """Return a predicate that restricts a timestamp column to these days.

        The column is compared without any transformation, which allows predicate pushdown.
        """
        return self._cover(
            column, lambda day: lit(f"{day}T00:00:00Z").cast("timestamp")
        )

    def _cover(self, column: str, day_start: Callable[[date], Column]) -> Column:
        predicate = lit(False)
        for first, last in self.spans:
            in_range = lit(True)
            if first != date.min:
                in_range &= col(column) >= day_start(first)
            if last != date.max:
                in_range &= col(column) < day_start(last + ONE_DAY)
            predicate |= in_range
        return predicate


ALL_DAYS = Days.between()
