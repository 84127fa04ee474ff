"""Identify timepoints with poor punctuality and schedule adjustments that could improve it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from punctua.functions.punctuality import (
    VARIANCE,
    is_on_time,
    safe_ratio,
    total,
    widen_variance,
)
from punctua.operators.components import with_components
from punctua.operators.counts import count_classes
from punctua.operators.departures import (
    get_dated_departures,
    read_departures,
    drop_null_rows,
)
from punctua.operators.lookups import (
    MONTH_NO_COL,
    ROUTE_COL,
    join_null_safe,
    with_month_stamp,
    with_routes,
)
from punctua.operators.ordering import top_n_per_group
from punctua.operators.visits import VISIT_KEYS
from punctua.scratch import checkpoint, materialize
from punctua.sources.warehouse import Source, Warehouse


def worst_timepoints(
    spark: SparkSession, source: Source, *, places: int = 3
) -> DataFrame:
    """Find the timepoints with the most early and late departures per route and month.

    ``miss_share`` is the timepoint's share of the route's early and late departures.
    """
    warehouse = Warehouse.open(spark, source)
    departures = with_routes(
        drop_null_rows(get_dated_departures(warehouse), "timepoint_key"),
        warehouse.routes,
    )
    group_cols = ("month_stamp", ROUTE_COL)
    miss_count = col("early") + col("late")
    counts = with_month_stamp(
        count_classes(departures, MONTH_NO_COL, ROUTE_COL, "timepoint_key")
    )
    counts_with_misses = checkpoint(counts.filter(miss_count > 0))
    ranked = top_n_per_group(
        counts_with_misses, group_cols, [miss_count.desc(), "timepoint_key"], places
    )
    route_totals = counts_with_misses.groupBy(*group_cols).agg(
        total(miss_count).alias("route_misses")
    )
    return join_null_safe(ranked, route_totals, group_cols).select(
        *group_cols,
        "place",
        "timepoint_key",
        "departures",
        "early",
        "late",
        safe_ratio(miss_count, "route_misses").alias("miss_share"),
    )


def schedule_retiming(
    spark: SparkSession,
    source: Source,
    *,
    max_shift_secs: int = 600,
    step_secs: int = 60,
) -> DataFrame:
    """Find the schedule shift that maximizes on-time departures for each pattern and timepoint.

    Ties are broken by the smallest absolute shift, then the earlier one. All candidates are
    evaluated in a single aggregation to avoid duplicating rows per candidate.
    """
    max_steps = max_shift_secs // step_secs
    shifts = [step * step_secs for step in range(-max_steps, max_steps + 1)]
    variance = widen_variance(VARIANCE)
    candidates = [
        struct(
            count_if(is_on_time(variance - shift)).alias("on_time"),
            lit(-rank).alias("preference"),
            lit(shift).alias("shift"),
        )
        for rank, shift in enumerate(sorted(shifts, key=abs))
    ]
    return (
        drop_null_rows(read_departures(Warehouse.open(spark, source)), "timepoint_key")
        .groupBy("pattern_key", "timepoint_key")
        .agg(
            count("*").alias("departures"),
            count_if(is_on_time()).alias("on_time"),
            array_max(array(*candidates)).alias("best"),
        )
        .withColumn("best_shift_secs", col("best.shift"))
        .withColumn("best_on_time", col("best.on_time"))
        .drop("best")
    )


def _build_neighbour_edges(visits: DataFrame) -> DataFrame:
    """Build edges between timepoints at consecutive stop sequence numbers within a trip.

    Dirty data can have several timepoints at one sequence number. Linking each to the smallest key
    at the previous and next stops gives the same connected components as linking all pairs.
    """
    stop_sequence = col("stop_sequence").cast("long")
    hubs = (
        visits.groupBy(*VISIT_KEYS)
        .agg(F.min("timepoint_key").alias("hub"))
        .select(
            "trip_key",
            explode(array(stop_sequence - 1, stop_sequence + 1)).alias("place"),
            "hub",
        )
    )
    edges = visits.withColumn("place", stop_sequence).join(hubs, ["trip_key", "place"])
    return edges.select("timepoint_key", "hub")


def late_corridors(
    spark: SparkSession,
    source: Source,
    *,
    min_departures: int = 20,
    min_late_share: float = 0.1,
) -> DataFrame:
    """Group adjacent, frequently late timepoints into corridors to report related delays together.

    A timepoint qualifies if it meets both ``min_departures`` and ``min_late_share``. Two timepoints
    are adjacent if any trip, on any route, serves them consecutively. Each corridor is a connected
    component identified by its smallest timepoint key.
    """
    departures = drop_null_rows(
        read_departures(Warehouse.open(spark, source)), "timepoint_key"
    )
    late_timepoints = materialize(
        count_classes(departures, "timepoint_key")
        .filter(
            (col("departures") >= min_departures)
            & (safe_ratio("late") >= min_late_share)
        )
        .select("timepoint_key", "departures", "late")
    )
    visits = (
        drop_null_rows(departures, *VISIT_KEYS)
        .select(*VISIT_KEYS, "timepoint_key")
        .distinct()
    )
    return with_components(
        late_timepoints,
        "timepoint_key",
        _build_neighbour_edges(
            materialize(visits.join(late_timepoints, "timepoint_key", "semi"))
        ),
        F.min("timepoint_key").alias("corridor_key"),
        count("*").alias("corridor_size"),
        total("late").alias("corridor_late"),
    )
