"""Business rules: on-time thresholds, club eligibility and report settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

# Inclusive schedule variance thresholds, in seconds, for early and late departures.
EARLY_LIMIT_SECS = -60
LATE_LIMIT_SECS = 300
# Models train only on variances up to this magnitude. Reports include every measured value.
PLAUSIBLE_SECS = 1800

# Monthly thresholds for an operator to qualify for the ninety percent club.
CLUB_MIN_DEPARTURES = 675
CLUB_MIN_SHARE = 0.895


@dataclass(frozen=True, order=True)
class MinimumChange:
    """A change to the club's minimum departure count, with its effective date."""

    since: date
    min_departures: int

    @classmethod
    def parse(cls, text: str) -> MinimumChange:
        """Parse a change in the format ``yyyy-MM-dd=<minimum>``."""
        effective_date, minimum = text.split("=")
        return cls(date.fromisoformat(effective_date), int(minimum))

    def __str__(self) -> str:
        return f"{self.since}={self.min_departures}"


# The lowered minimum for summer 2020, and the effective date of each change.
LOWERED_MIN_DEPARTURES = 300
CLUB_MINIMUM_CHANGES = (
    MinimumChange(date(2020, 7, 2), LOWERED_MIN_DEPARTURES),
    MinimumChange(date(2020, 8, 28), CLUB_MIN_DEPARTURES),
)


class Unmatched(str, Enum):
    """How to handle a departure whose operator or route has no matching dimension row."""

    KEEP = "keep"
    DROP = "drop"


class Headings(str, Enum):
    """The letter case of the route report's column headers."""

    UPPER = "upper"
    TITLE = "title"


class Dialect(str, Enum):
    """How CSV fields are written.

    ``QUOTED`` quotes all strings and writes null as an unquoted ``NA``. ``MINIMAL`` quotes strings
    only where necessary and writes null as an empty field.
    """

    QUOTED = "quoted"
    MINIMAL = "minimal"


@dataclass(frozen=True)
class ClubRule:
    """Club eligibility thresholds. With ``strict``, ``min_share`` is an exclusive bound."""

    min_departures: int = CLUB_MIN_DEPARTURES
    min_share: float = CLUB_MIN_SHARE
    strict: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.min_share <= 1:
            raise ValueError(
                f"min_share is a fraction from 0 to 1, not {self.min_share}"
            )

    def share_suffices(self, prefix: str = "") -> Column:
        """Return whether the unrounded on-time share meets the threshold. Never null."""
        share = try_divide(f"{prefix}on_time", f"{prefix}departures")
        meets_threshold = (
            share > self.min_share if self.strict else share >= self.min_share
        )
        return coalesce(meets_threshold, lit(False))

    def admits(self, prefix: str = "") -> Column:
        """Return whether ``<prefix>departures`` and ``<prefix>on_time`` meet both thresholds."""
        return (
            col(f"{prefix}departures") >= self.min_departures
        ) & self.share_suffices(prefix)


STANDARD_CLUB = ClubRule()
STRICT_CLUB = ClubRule(strict=True)


@dataclass(frozen=True)
class Edition:
    """Configuration for one variant of the monthly reports."""

    months_back: int = 1
    club: ClubRule = STANDARD_CLUB
    unmatched: Unmatched = Unmatched.KEEP
    headings: Headings = Headings.UPPER
    dialect: Dialect = Dialect.QUOTED


STANDARD_EDITION = Edition()
MATCHED_EDITION = Edition(
    months_back=2,
    club=STRICT_CLUB,
    unmatched=Unmatched.DROP,
    headings=Headings.TITLE,
    dialect=Dialect.MINIMAL,
)
BOARD_EDITION = Edition(
    months_back=2, club=ClubRule(min_departures=LOWERED_MIN_DEPARTURES)
)
