"""Time series models of each route's daily on-time share."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    log1p,
    median,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from punctua import defaults
from punctua.functions.dates import date_range
from punctua.functions.punctuality import clip_fraction, safe_ratio
from punctua.operators.counts import roll_up_counts
from punctua.operators.lookups import ROUTE_COL, join_null_safe
from punctua.periods import Month, Period
from punctua.plans.routes.trends import route_day_window, route_days
from punctua.scratch import checkpoint
from punctua.sources.warehouse import Source, Warehouse

# Number of departures at which a route's level and the network's have equal weight.
LEVEL_PRIOR = 50
# Number of observed days at which a weekday's effect is shrunk by half.
WEEKDAY_PRIOR = 50


def route_daily_forecast(
    spark: SparkSession,
    source: Source,
    *,
    month: Month = defaults.MONTH,
    days: int = 14,
    half_life_days: float = 90.0,
) -> DataFrame:
    """Forecast each route's daily on-time share for the days after a month.

    The forecast is the route's level plus a network-wide weekday effect. The level is exponentially
    weighted and shrunk toward the network's for routes with few departures. Data after ``month``
    is not used for fitting; actuals are included only for comparison.
    """
    daily_counts = checkpoint(route_days(Warehouse.open(spark, source)))
    horizon = Period(month.end, month.end + timedelta(days=days))
    age_days = datediff(lit(horizon.start), "calendar_date")
    history = daily_counts.filter(age_days > 0)

    weight = F.pow(0.5, age_days / half_life_days)
    on_time, departures = (
        F.sum(weight * col(name)) for name in ("on_time", "departures")
    )
    network_share = history.agg(
        coalesce(safe_ratio(on_time, departures), lit(0.0))
    ).first()[0]
    levels = history.groupBy(ROUTE_COL).agg(
        ((on_time + LEVEL_PRIOR * network_share) / (departures + LEVEL_PRIOR)).alias(
            "level"
        )
    )
    # Weather affects a whole day at once, so a weekday's sample size is counted in days.
    shrinkage_factor = count("*") / (count("*") + WEEKDAY_PRIOR)
    weekday_effects = (
        roll_up_counts(history, "calendar_date")
        .groupBy(weekday("calendar_date").alias("weekday"))
        .agg(
            (
                shrinkage_factor * (safe_ratio(on_time, departures) - network_share)
            ).alias("effect")
        )
    )

    forecast = col("level") + coalesce("effect", lit(0.0))
    date_spine = (
        levels.withColumn(
            "calendar_date", explode(date_range(lit(horizon.start), lit(horizon.end)))
        )
        .withColumn("weekday", weekday("calendar_date"))
        .join(weekday_effects, "weekday", "left")
    )
    return join_null_safe(
        date_spine, daily_counts, [ROUTE_COL, "calendar_date"], "left"
    ).select(
        ROUTE_COL,
        "calendar_date",
        coalesce("departures", lit(0)).alias("departures"),
        safe_ratio().alias("actual_share"),
        clip_fraction(forecast).alias("forecast_share"),
    )


def _rolling_median(value: Column, window: WindowSpec) -> Column:
    """Return the upper median over a window. Intended for small frames of a few weeks."""
    values = sort_array(collect_list(value).over(window))
    return get(values, floor(size(values) / 2).cast("int"))


def _remove_network_shocks(daily_counts: DataFrame) -> DataFrame:
    """Add ``level``: the route's share minus the network's deviation from its 15-day median.

    A centred median preserves step changes, so only transient events such as storms are removed.
    """
    same_day_share = F.max(when(col("offset") == 0, safe_ratio()))
    shocks = (
        roll_up_counts(daily_counts, "calendar_date")
        .withColumn("offset", explode(sequence(lit(-7), lit(7))))
        .groupBy(date_add("calendar_date", "offset").alias("calendar_date"))
        .agg((same_day_share - median(safe_ratio())).alias("shock"))
    )
    return daily_counts.join(shocks, "calendar_date").withColumn(
        "level", safe_ratio() - col("shock")
    )


def _with_noise_variance(levels: DataFrame) -> DataFrame:
    """Add ``noise``, the route's per-departure variance estimated from daily first differences.

    Delays within a trip are correlated, so the binomial variance is only a lower bound.
    """
    route_window = Window.partitionBy(ROUTE_COL)
    date_window = route_window.orderBy("calendar_date")
    level_diff = col("level") - lag("level").over(date_window)
    variance_scale = 1 / col("departures") + 1 / lag("departures").over(date_window)
    route_share = safe_ratio(
        F.sum("on_time").over(route_window), F.sum("departures").over(route_window)
    )
    return levels.withColumn(
        "noise", level_diff * level_diff / variance_scale
    ).withColumn(
        "noise",
        greatest(avg("noise").over(route_window), route_share * (1 - route_share)),
    )


def _segment_stats(suffix: str, window: WindowSpec) -> dict[str, Column]:
    """Return a route's window aggregates for one side of a candidate change point."""
    departures = F.sum("departures").over(window)
    return {
        f"days_{suffix}": count("*").over(window),
        f"departures_{suffix}": departures,
        f"share_{suffix}": F.sum("on_time").over(window) / departures,
        f"level_{suffix}": F.sum(col("level") * col("departures")).over(window)
        / departures,
        f"median_{suffix}": _rolling_median(col("level"), window),
    }


def _p_value_bound(z_score: Column, days: Column) -> Column:
    """Return an upper bound on the score's p-value, Bonferroni-corrected for ``days`` tests.

    The noise is estimated from the same days, so the score has the heavier tails of Student's t.
    It is first converted to the normal score with the same tail probability (Wallace, 1959).
    """
    normal_score = sqrt((days - 1.5) * log1p(try_divide(z_score * z_score, days - 1)))
    unadjusted_p_value = try_divide(
        exp(-normal_score * normal_score / 2) * math.sqrt(2 / math.pi), normal_score
    )
    return least(days * unadjusted_p_value, lit(1.0))


def route_change_points(
    spark: SparkSession,
    source: Source,
    *,
    span_days: int = 35,
    min_days: int = 10,
    min_shift: float = 0.03,
    min_score: float = 3.0,
    significance: float = 0.05,
) -> DataFrame:
    """Detect sustained shifts in each route's on-time share, such as after a timetable change.

    A moving-sum test compares the ``span_days`` starting at each date with those before it, and
    requires ``min_days`` of data on both sides. A date is a candidate if the level shifts by at
    least ``min_shift`` and ``min_score`` standard errors, the median shifts with it, and no date
    within the span scores higher in the same direction. A temporary shift therefore yields one row
    for its start and one for its end. ``shift`` excludes transient network-wide shocks; the two
    shares are unadjusted.

    Every date of every route is tested, so some candidates are false positives. Only rows marked
    ``significant`` are change points: the family-wise error rate across the network is at most
    ``significance``. ``false_alarm_chance`` is the p-value adjusted for the row's route alone.
    """
    daily_counts = checkpoint(route_days(Warehouse.open(spark, source)))
    route_count = daily_counts.select(ROUTE_COL).distinct().count()
    p_value = _p_value_bound(col("z_score"), col("tries"))
    before_window = route_day_window(-span_days, -1)
    after_window = route_day_window(0, span_days - 1)
    shift = col("level_after") - col("level_before")
    variance_scale = 1 / col("departures_before") + 1 / col("departures_after")
    # A few outlier days shift the mean level but not the median.
    is_sustained = try_divide(col("median_after") - col("median_before"), shift) >= 0.5
    candidates = (
        _with_noise_variance(_remove_network_shocks(daily_counts))
        .withColumns(
            {
                **_segment_stats("before", before_window),
                **_segment_stats("after", after_window),
            }
        )
        .withColumn("z_score", try_divide(shift, sqrt(col("noise") * variance_scale)))
        .withColumn("tries", count("*").over(Window.partitionBy(ROUTE_COL)))
        .filter(least("days_before", "days_after") >= min_days)
        .filter(
            (F.abs(shift) >= min_shift) & (F.abs("z_score") >= min_score) & is_sustained
        )
    )
    rank_key = struct(F.abs("z_score"), -unix_date("calendar_date"))
    peak_window = route_day_window(-span_days, span_days).partitionBy(
        ROUTE_COL, signum("z_score")
    )
    return (
        candidates.withColumn("peak", F.max(rank_key).over(peak_window))
        .filter(rank_key == col("peak"))
        .select(
            ROUTE_COL,
            col("calendar_date").alias("change_date"),
            "departures_before",
            "departures_after",
            "share_before",
            "share_after",
            shift.alias("shift"),
            "z_score",
            p_value.alias("false_alarm_chance"),
            (p_value * route_count <= significance).alias("significant"),
        )
    )
