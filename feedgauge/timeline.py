"""UTC date ranges, time bucketing, and the product dates that jobs use by default."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

SLOT = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC days from `first` to `last`. `None` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"period starts on {self.first}, after its last day {self.last}"
            )

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse `FIRST..LAST`, where either date may be omitted."""
        first, last = (
            date.fromisoformat(day) if day else None for day in text.split("..")
        )
        return cls(first, last)

    @classmethod
    def before(cls, day: date, num_days: int | None = None) -> Self:
        """Return the period of `num_days` days before `day`, or of all earlier days by default."""
        return cls(None if num_days is None else day - num_days * DAY, day - DAY)

    @classmethod
    def covering(cls, days: Iterable[date]) -> list[Self]:
        """Merge `days` into the fewest periods that cover exactly those days."""
        periods: list[Self] = []
        for day in sorted(set(days)):
            is_consecutive = bool(periods) and periods[-1].last == day - DAY
            periods.append(cls(periods.pop().first if is_consecutive else day, day))
        return periods

    def without(self, others: Iterable["Period"]) -> list["Period"]:
        """Subtract the bounded periods `others` from this period and return the remaining parts."""
        gaps, gap_start = [], self.first
        for other in sorted(others, key=lambda period: period.first):
            gaps.append((gap_start, min(other.first - DAY, self.last or date.max)))
            gap_start = max(other.last + DAY, gap_start or date.min)
        gaps.append((gap_start, self.last))
        return [Period(*gap) for gap in gaps if None in gap or gap[0] <= gap[1]]

    def days(self) -> list[date]:
        """Return every day of a bounded period, in order."""
        return [EPOCH.date() + day_index * DAY for day_index in self.steps(DAY)]

    def steps(self, width: timedelta) -> range:
        """Return the indices of the buckets of size `width` that make up a bounded period."""
        if self.first is None or self.last is None:
            raise ValueError("this job needs a period with both a first and a last day")
        start = start_of_day(self.first)
        end = start_of_day(self.last + DAY)
        return range(bucket_index(start, width), bucket_index(end, width))


ALL_DAYS = Period()


def as_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to UTC. Naive timestamps are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def bucket_index(timestamp: datetime, width: timedelta) -> int:
    """Return the number of whole buckets of size `width` between the epoch and `timestamp`."""
    return (as_utc(timestamp) - EPOCH) // width


def floor_to_bucket(timestamp: datetime, width: timedelta) -> datetime:
    """Return the start of the bucket of size `width` that contains `timestamp`."""
    return EPOCH + bucket_index(timestamp, width) * width


def start_of_week(day: date) -> date:
    """Return the Sunday on or before `day`, which identifies its week."""
    return day - day.isoweekday() % 7 * DAY


# No job reads the system clock, so reruns are deterministic. Callers pass their own dates.
LAUNCH_DAY = date(2023, 5, 24)
NOW = datetime(2023, 8, 1, 18, 7, tzinfo=UTC)
TODAY = NOW.date()

AA_WEEK = Period(date(2023, 6, 23), date(2023, 6, 29))
AB_WEEK = Period(date(2023, 6, 30), date(2023, 7, 6))
AD_CAMPAIGN_DAY = date(2023, 7, 13)
DROP_DAY = date(2023, 7, 22)
