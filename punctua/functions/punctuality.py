"""Column expressions for classifying departures and computing punctuality counts and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_if,
    lit,
    rint,
    try_divide,
    when,
)

from punctua.rules import EARLY_LIMIT_SECS, LATE_LIMIT_SECS, PLAUSIBLE_SECS

VARIANCE = "depart_time_variance_secs"
CLASSES = ("on_time", "early", "late")
COUNTS = ("departures", *CLASSES)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def widen_variance(variance: Column | str) -> Column:
    """Widen a variance column to at least 64 bits to prevent overflow in subtraction."""
    return _to_column(variance) + lit(0).cast("long")


def is_early(
    variance: Column | str = VARIANCE, limit: int = EARLY_LIMIT_SECS
) -> Column:
    """Return whether the variance is at or below the early threshold; null if unmeasured."""
    return _to_column(variance) <= limit


def is_late(variance: Column | str = VARIANCE, limit: int = LATE_LIMIT_SECS) -> Column:
    """Return whether the variance is at or above the late threshold; null if unmeasured."""
    return _to_column(variance) >= limit


def is_on_time(variance: Column | str = VARIANCE) -> Column:
    """Return whether a departure was neither early nor late; null if unmeasured."""
    return ~is_early(variance) & ~is_late(variance)


def is_plausible() -> Column:
    """Return whether the variance is in the plausible range. Outliers indicate clock faults."""
    return F.col(VARIANCE).between(-PLAUSIBLE_SECS, PLAUSIBLE_SECS)


def class_flags() -> dict[str, Column]:
    """Return a boolean column per class, in the column order used by row-level exports."""
    return {"late": is_late(), "early": is_early(), "on_time": is_on_time()}


def class_indicators() -> dict[str, Column]:
    """Return a 0/1 indicator column per class, so that spreadsheets can sum them."""
    return {name: flag.cast("int") for name, flag in class_flags().items()}


def class_name() -> Column:
    """Label a departure as ``early``, ``late`` or ``on_time``; null if unmeasured."""
    return (
        when(is_early(), "early").when(is_late(), "late").when(is_on_time(), "on_time")
    )


def class_counts() -> list[Column]:
    """Return aggregate expressions that count measured departures overall and by class."""
    flags = class_flags()
    counts_by_class = [count_if(flags[name]).alias(name) for name in CLASSES]
    return [count(VARIANCE).alias("departures"), *counts_by_class]


def total(col: Column | str, where: Column | None = None) -> Column:
    """Sum ``col`` over the rows matching ``where``, returning 0 instead of null if none match."""
    values = _to_column(col) if where is None else when(where, _to_column(col))
    return coalesce(F.sum(values), lit(0))


def club_totals(where: Column | None = None, prefix: str = "") -> list[Column]:
    """Sum the departure and on-time counts used for club eligibility, prefixing their aliases."""
    return [
        total(name, where).alias(prefix + name) for name in ("departures", "on_time")
    ]


def safe_ratio(
    numerator: Column | str = "on_time", denominator: Column | str = "departures"
) -> Column:
    """Return the unrounded ratio, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def clip_fraction(estimate: Column) -> Column:
    """Clip an estimated fraction to the range [0, 1]."""
    return when(estimate < 0, 0.0).when(estimate > 1, 1.0).otherwise(estimate)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a whole percentage such as ``90%``, rounding half to even.

    In floating point, dividing by 0.01 and multiplying by 100 round some ties differently. Division
    is used to match the published figures.
    """
    return concat(rint(fraction / 0.01).cast("long").cast("string"), lit("%"))


def class_percents() -> dict[str, Column]:
    """Format each class's percentage. Values are rounded independently and may not sum to 100."""
    return {f"{name}_pct": format_percent(safe_ratio(name)) for name in CLASSES}
