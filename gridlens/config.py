"""Parameters shared by the jobs: calendar, cutoff, windows and series codes."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True)
class MarketConfig:
    """Everything a job needs to know about the market it analyses.

    Dates are local calendar dates in ``timezone``.  The comparison windows are
    ``window_days`` long on each side of ``cutoff``: the day before the cutoff is the
    last "before" day and the cutoff itself is the first "after" day.  Windows use
    day arithmetic, never calendar months, so a leap day shortens the span in months.
    """

    timezone: str = "Europe/Berlin"
    cutoff: date = date(2023, 4, 15)
    window_days: int = 365
    analysis_start: date | None = date(2022, 1, 1)
    analysis_end: date | None = date(2026, 12, 31)
    home_region: str = "DE"
    # Generation and consumption codes of the series catalog: brown coal, nuclear,
    # offshore wind, run-of-river hydro, other fossil, other renewables, bioenergy,
    # onshore wind, solar, black coal, pumped hydro, fossil gas, and grid load.
    generation_codes: tuple[int, ...] = (
        2101, 2102, 2103, 2104, 2105, 2106, 3301, 3302, 3303, 3304, 3305, 3306, 520,
    )
    # Day-ahead price series of the home market and its neighbour, with the country
    # each one is reported under.
    home_price_code: int = 7710
    neighbour_price_code: int = 318
    home_country: str = "Germany"
    neighbour_country: str = "France"
    load_code: int = 520
    # Weather-driven output subtracted from load: offshore wind, onshore wind, solar.
    variable_codes: tuple[int, ...] = (2103, 3302, 3303)
    # Display labels of the two comparison windows (en dashes).
    period_labels: dict[str, str] = field(
        default_factory=lambda: {
            "year_before": "Apr 2022 – Apr 2023 (Before phase-out)",
            "year_after": "Apr 2023 – Apr 2024 (After phase-out)",
        }
    )
    rolling_rows: int = 30

    @property
    def price_codes(self) -> tuple[int, int]:
        return (self.home_price_code, self.neighbour_price_code)

    @property
    def countries(self) -> dict[int, str]:
        return {self.home_price_code: self.home_country,
                self.neighbour_price_code: self.neighbour_country}

    @property
    def before_start(self) -> date:
        return self.cutoff - timedelta(days=self.window_days)

    @property
    def before_end(self) -> date:
        return self.cutoff - timedelta(days=1)

    @property
    def after_start(self) -> date:
        return self.cutoff

    @property
    def after_end(self) -> date:
        return self.cutoff + timedelta(days=self.window_days - 1)


DEFAULT_CONFIG = MarketConfig()


@dataclass(frozen=True)
class FetchConfig:
    """Parameters of a fetch run against the chart API (or its stored responses)."""

    region: str = "DE"
    resolution: str = "day"
    start: date = date(2022, 1, 1)
    end: date = date(2026, 4, 19)
    run_at: datetime = datetime(2026, 4, 20, 12, 0, 0, tzinfo=timezone.utc)
    codes: tuple[int, ...] | None = None  # None selects every catalog code
    timezone: str = "UTC"  # whose days ``start`` and ``end`` are

    @classmethod
    def yesterday(cls, run_at: datetime | None = None, **others) -> FetchConfig:
        """A run at ``run_at`` (by default now) that fetches the UTC day before it."""
        run_at = run_at or datetime.now(timezone.utc)
        day = run_at.astimezone(timezone.utc).date() - timedelta(days=1)
        return cls(**{"start": day, "end": day, "run_at": run_at} | others)

    @property
    def run_date(self) -> date:
        return self.run_at.astimezone(timezone.utc).date()


DEFAULT_FETCH = FetchConfig()
