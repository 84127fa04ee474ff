"""Schedule-adherence reporting and analysis for transit networks, on Spark."""

from punctua.periods import Month, Period
from punctua.rules import ClubRule, Dialect, Edition, Headings, Unmatched
from punctua.session import build_session
from punctua.sources.warehouse import Warehouse

__all__ = [
    "ClubRule",
    "Dialect",
    "Edition",
    "Headings",
    "Month",
    "Period",
    "Unmatched",
    "Warehouse",
    "build_session",
]
