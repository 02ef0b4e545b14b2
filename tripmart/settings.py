"""Default business settings, each of which can be overridden through a job parameter."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"period ends on {self.last_day}, before {self.first_day}")

    @property
    def start(self) -> datetime:
        return datetime.combine(self.first_day, time.min)

    @property
    def end(self) -> datetime:
        """The last whole second of the period, used as the inclusive bound in source requests."""
        return datetime.combine(self.last_day, time(23, 59, 59))

    @property
    def days(self) -> list[date]:
        num_days = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(days=offset) for offset in range(num_days)]


@dataclass(frozen=True)
class OutlierLimits:
    """Duration and distance thresholds above which a trip is an outlier."""

    max_seconds: int = 10_800
    max_miles: float = 100


REPORTING_PERIOD = Period(date(2025, 12, 3), date(2026, 1, 31))
OUTLIER_LIMITS = OutlierLimits()

# The source returns at most PAGE_SIZE records per request and lags by about two weeks.
PAGE_SIZE = 50_000
SOURCE_LAG = timedelta(days=14)

# Many totals include an unitemized surcharge. Differences within the tolerance are rounding noise.
SURCHARGE = Decimal("0.50")
TOTAL_TOLERANCE = Decimal("0.10")

# A batch fails its outlier check at or above this percentage of outliers.
MAX_OUTLIER_PCT = 1

# Sentinel community area for pickups and dropoffs outside the city.
OUTSIDE_CITY = -1
