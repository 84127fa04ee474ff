"""Imputation of schedule variance for unmeasured departures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    struct,
    when,
)

from punctua import defaults
from punctua.functions.punctuality import (
    VARIANCE,
    clip_fraction,
    is_on_time,
    is_plausible,
    safe_ratio,
    total,
)
from punctua.operators.counts import count_classes, roll_up_counts
from punctua.operators.departures import (
    read_departures,
    drop_null_rows,
    with_service_patterns,
)
from punctua.operators.effects import SCORE_COL, EffectsModel, Factor, mean_step
from punctua.operators.lookups import (
    OPERATOR_KEYS,
    join_null_safe,
    with_dates,
    with_operators,
)
from punctua.periods import Month
from punctua.scratch import materialize
from punctua.sources.warehouse import Source, Warehouse

TRIP_KEYS = ("date_key", "trip_key")
STOP_KEYS = (*TRIP_KEYS, "stop_sequence")
# Stops of a trip per window partition. Affects parallelism only, not results.
STOPS_PER_BLOCK = 1024
# Imputation methods, from the strongest evidence to the weakest.
SAME_STOP = "same_stop"
BETWEEN_STOPS = "between"
NEAREST_STOP = "nearest"
USUAL = "usual"

# Factors for the baseline schedule variance at a stop. Prior weights are in departures.
BASELINE_FACTORS = (
    Factor(("stop_sequence",), prior=1),
    Factor(("pattern_key", "stop_sequence"), prior=20),
)
# Calibrate to the observed on-time rate per method and 30-second bucket of the estimate.
CALIBRATION_FACTORS = (Factor(("method", "half_minute"), prior=2),)


def _nearest_non_null_values(
    last: Column, first: Column, partition_cols: Sequence[str], order_col: str
) -> list[Column]:
    """Return the nearest non-null preceding ``last`` and following ``first`` in each partition."""
    preceding_window = Window.partitionBy(*partition_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return [
        F.last(last, True).over(preceding_window.orderBy(order_col)),
        F.last(first, True).over(preceding_window.orderBy(desc(order_col))),
    ]


def _compute_trip_offsets(facts: DataFrame) -> DataFrame:
    """Compute each trip stop's observed offset from baseline and an estimate from its neighbours.

    ``offset`` excludes the stop's own reading, so it can be validated on measured stops. Neighbours
    are looked up within the stop's block, then among the boundary stops of the trip's other blocks.
    """
    stops = (
        drop_null_rows(facts, *STOP_KEYS)
        .groupBy(*STOP_KEYS)
        .agg(
            avg(when(is_plausible(), col(VARIANCE) - col(SCORE_COL))).alias(
                "own_offset"
            )
        )
        .withColumn("block", floor(col("stop_sequence") / STOPS_PER_BLOCK))
    )
    position = col("stop_sequence").cast("double")
    observation = when(
        col("own_offset").isNotNull(), struct(position.alias("place"), "own_offset")
    )
    block_keys = [*TRIP_KEYS, "block"]
    cross_block_neighbours = (
        stops.groupBy(*block_keys)
        .agg(F.max(observation).alias("last"), F.min(observation).alias("first"))
        .select(
            *block_keys,
            *_nearest_non_null_values(col("last"), col("first"), TRIP_KEYS, "block"),
        )
        .toDF(*block_keys, "before", "after")
    )
    in_block_neighbours = zip(
        ("before", "after"),
        _nearest_non_null_values(observation, observation, block_keys, "stop_sequence"),
        strict=True,
    )
    stops_with_neighbours = stops.join(cross_block_neighbours, block_keys).withColumns(
        {side: coalesce(neighbour, side) for side, neighbour in in_block_neighbours}
    )
    before, after = col("before"), col("after")
    weight = (position - before.place) / (after.place - before.place)
    interpolated = before.own_offset + weight * (after.own_offset - before.own_offset)
    nearest = coalesce(before.own_offset, after.own_offset)
    method = when(interpolated.isNotNull(), BETWEEN_STOPS).when(
        nearest.isNotNull(), NEAREST_STOP
    )
    return stops_with_neighbours.select(
        *STOP_KEYS,
        "own_offset",
        coalesce(interpolated, nearest).alias("offset"),
        method.alias("method"),
    )


def _with_estimates(facts: DataFrame) -> DataFrame:
    """Return the facts of trips with missing readings, adding ``estimated_secs`` and ``method``.

    Measured facts also get a leave-one-out estimate.
    """
    unscored = facts.withColumn(SCORE_COL, lit(0.0))
    baseline_model = EffectsModel().extended(
        unscored.filter(is_plausible()), BASELINE_FACTORS, mean_step(VARIANCE)
    )
    incomplete_trips = (
        facts.filter(col(VARIANCE).isNull()).select(*TRIP_KEYS).distinct()
    )
    scored = materialize(
        baseline_model.added_to(
            join_null_safe(unscored, materialize(incomplete_trips), TRIP_KEYS, "semi")
        )
    )
    same_stop_offset = when(col(VARIANCE).isNull(), col("own_offset"))
    return scored.join(_compute_trip_offsets(scored), list(STOP_KEYS), "left").select(
        *facts.columns,
        coalesce(
            when(same_stop_offset.isNotNull(), SAME_STOP), "method", lit(USUAL)
        ).alias("method"),
        (col(SCORE_COL) + coalesce(same_stop_offset, "offset", lit(0.0))).alias(
            "estimated_secs"
        ),
    )


def unmeasured_estimates(
    spark: SparkSession, source: Source, *, month: Month = defaults.MONTH
) -> DataFrame:
    """Impute the schedule variance, in seconds, of each unmeasured in-service fact in a month.

    The estimate is the stop's baseline variance plus the trip's offset from baseline. The offset
    comes from a measured duplicate (``same_stop``), else from interpolating the measured stops on
    either side (``between``), else from the ``nearest`` one. A trip with no measured stop falls
    back to the baseline (``usual``).

    Estimates have less spread than observed values, so classifying them would inflate on-time
    shares. Instead ``on_time_chance`` is calibrated on measured departures estimated the same way.
    """
    warehouse = Warehouse.open(spark, source)
    facts = with_service_patterns(warehouse.facts(month), warehouse.patterns).select(
        "adherence_key", "user_key", "pattern_key", *STOP_KEYS, VARIANCE
    )
    estimates = materialize(_with_estimates(facts)).withColumns(
        {
            SCORE_COL: is_on_time("estimated_secs").cast("double"),
            "half_minute": floor(col("estimated_secs") / 30),
            "on_time": is_on_time().cast("double"),
        }
    )
    is_measured = col(VARIANCE).isNotNull()
    calibration_model = EffectsModel().extended(
        estimates.filter(is_measured), CALIBRATION_FACTORS, mean_step("on_time")
    )
    return with_dates(
        calibration_model.added_to(estimates.filter(~is_measured)), warehouse.dates
    ).select(
        "adherence_key",
        "calendar_date",
        "user_key",
        "trip_key",
        "stop_sequence",
        "method",
        "estimated_secs",
        when(col("method") != USUAL, clip_fraction(col(SCORE_COL))).alias(
            "on_time_chance"
        ),
    )


def unmeasured_imputation(
    spark: SparkSession, source: Source, *, month: Month = defaults.MONTH
) -> DataFrame:
    """Compute each operator's on-time share with unmeasured departures imputed.

    Departures in ``estimated_from_trip`` use their probability from ``unmeasured_estimates``. The
    rest have no trip-level evidence and use the operator's share over all other departures.
    """
    warehouse = Warehouse.open(spark, source)
    unmeasured_totals = (
        unmeasured_estimates(spark, warehouse, month=month)
        .groupBy("user_key")
        .agg(
            count("*").alias("unmeasured"),
            count("on_time_chance").alias("estimated_from_trip"),
            total("on_time_chance").alias("chances"),
            total("estimated_secs").alias("seconds"),
        )
    )
    user_totals = count_classes(
        read_departures(warehouse, month), "user_key"
    ).unionByName(unmeasured_totals, allowMissingColumns=True)
    metric_cols = [name for name in user_totals.columns if name != "user_key"]
    imputed_share = safe_ratio(
        col("on_time") + col("chances"), col("departures") + col("estimated_from_trip")
    )
    return roll_up_counts(
        with_operators(user_totals, warehouse.users),
        *OPERATOR_KEYS,
        columns=metric_cols,
    ).select(
        *OPERATOR_KEYS,
        "departures",
        "on_time",
        "unmeasured",
        "estimated_from_trip",
        safe_ratio("seconds", "unmeasured").alias("mean_estimated_secs"),
        col("chances").alias("estimated_on_time"),
        safe_ratio().alias("measured_share"),
        imputed_share.alias("imputed_share"),
        (imputed_share - safe_ratio()).alias("share_change"),
    )
