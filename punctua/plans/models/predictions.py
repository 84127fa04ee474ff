"""Departure-level predictions. Both models train before a cutoff date and score from it onward."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    hour,
    lit,
    regr_intercept,
    regr_slope,
)

from punctua import defaults
from punctua.functions.punctuality import VARIANCE, is_late, is_plausible, total
from punctua.operators.counts import count_classes
from punctua.operators.departures import (
    get_dated_departures,
    drop_null_rows,
    get_in_service_readings,
)
from punctua.operators.effects import (
    SCORE_COL,
    EffectsModel,
    Factor,
    log_odds_step,
    mean_step,
    score_to_probability,
)
from punctua.operators.lookups import with_dates
from punctua.operators.visits import (
    PREVIOUS_VARIANCE,
    VISIT_KEYS,
    get_visits_with_previous,
)
from punctua.scratch import materialize
from punctua.sources.warehouse import Source, Warehouse

# Prior weights are in late departures.
NETWORK_RISK_FACTORS = (
    Factor(("stop_sequence",), prior=20),
    Factor(("route_key", "direction_name", "timepoint_key"), prior=20),
    Factor(("day_type", "hour_of_day"), prior=80),
)
OPERATOR_RISK_FACTORS = (Factor(("user_key",), prior=20),)

# Prior weights are in observations.
PROGRESS_FACTORS = (
    Factor(("previous_timepoint_key", "timepoint_key"), prior=10),
    Factor(("previous_minute",), prior=50),
    Factor(("user_key",), prior=30),
)


def late_risk_model(
    spark: SparkSession, source: Source, *, score_from: date = defaults.MONTH.start
) -> DataFrame:
    """Train on departures before ``score_from`` and predict the late probability of the rest.

    The log odds are a sum of effects for stop sequence, route timepoint, hour by day type and
    operator. All of these features are known before departure. Network effects are fitted on
    pre-aggregated counts, so training scans the facts only twice.
    """
    departures = get_dated_departures(Warehouse.open(spark, source)).withColumn(
        "hour_of_day", hour("scheduled_at")
    )
    is_training = col("calendar_date") < lit(score_from)
    training_data = departures.filter(is_training)

    network_cols = [name for factor in NETWORK_RISK_FACTORS for name in factor.columns]
    network_counts = materialize(
        count_classes(training_data, *network_cols).drop("on_time", "early")
    )
    late_count, total_count = network_counts.agg(
        total("late"), total("departures")
    ).first()
    initial_score = {
        SCORE_COL: lit(math.log((late_count + 1) / (total_count - late_count + 1)))
    }

    step = log_odds_step("late", "departures")
    labelled_departures = training_data.withColumns(
        {"late": is_late().cast("int"), "departures": lit(1), **initial_score}
    )
    model = (
        EffectsModel()
        .extended(network_counts.withColumns(initial_score), NETWORK_RISK_FACTORS, step)
        .extended(labelled_departures, OPERATOR_RISK_FACTORS, step)
    )
    return model.added_to(
        departures.filter(~is_training).withColumns(initial_score)
    ).select(
        "adherence_key",
        "calendar_date",
        is_late().alias("late"),
        score_to_probability().alias("late_probability"),
    )


def _build_progress_features(warehouse: Warehouse) -> DataFrame:
    """Build lag features for plausible visits that have a plausible visit at the previous stop."""
    readings = with_dates(
        get_in_service_readings(warehouse, *VISIT_KEYS), warehouse.dates
    )
    visits = get_visits_with_previous(
        readings.filter(is_plausible()),
        ["calendar_date", "trip_key"],
        "timepoint_key",
        "user_key",
    )
    features = drop_null_rows(visits, PREVIOUS_VARIANCE)
    return features.withColumn("previous_minute", floor(col(PREVIOUS_VARIANCE) / 60))


def next_timepoint_model(
    spark: SparkSession, source: Source, *, score_from: date = defaults.MONTH.start
) -> DataFrame:
    """Predict a vehicle's schedule variance at its next timepoint from its current delay.

    A linear regression on the current delay gives the baseline. Effects then adjust it for the
    next segment, the size of the delay (early vehicles wait) and the operator.
    """
    features = materialize(_build_progress_features(Warehouse.open(spark, source)))
    is_training = col("calendar_date") < lit(score_from)
    intercept, slope = (
        features.filter(is_training)
        .agg(
            coalesce(regr_intercept(VARIANCE, PREVIOUS_VARIANCE), lit(0.0)),
            coalesce(regr_slope(VARIANCE, PREVIOUS_VARIANCE), lit(1.0)),
        )
        .first()
    )
    baseline = features.withColumn(
        SCORE_COL, intercept + slope * col(PREVIOUS_VARIANCE)
    )
    model = EffectsModel().extended(
        baseline.filter(is_training), PROGRESS_FACTORS, mean_step(VARIANCE)
    )
    return model.added_to(baseline.filter(~is_training)).select(
        "calendar_date",
        "trip_key",
        "stop_sequence",
        col(PREVIOUS_VARIANCE).alias("previous_secs"),
        col(VARIANCE).alias("actual_secs"),
        col(SCORE_COL).alias("predicted_secs"),
    )
