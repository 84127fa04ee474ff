"""Evaluate the models on holdout data and check for data leakage."""

import random
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from punctua.concurrency import run_concurrently
from punctua.functions.punctuality import VARIANCE
from punctua.operators.lookups import with_dates
from punctua.plans.models.habits import (
    operator_profile_clusters,
    operator_route_effects,
)
from punctua.plans.models.imputation import unmeasured_estimates, unmeasured_imputation
from punctua.plans.models.predictions import late_risk_model, next_timepoint_model
from punctua.plans.models.route_series import route_change_points, route_daily_forecast
from punctua.rules import Unmatched
from punctua.sources.schemas import FACTS
from punctua.sources.warehouse import Warehouse
from tests.building import fact, write_warehouse
from tests.comparing import assert_same_rows, run_sql, rows_of

MODELS = [
    late_risk_model,
    next_timepoint_model,
    operator_route_effects,
    operator_profile_clusters,
    route_daily_forecast,
    route_change_points,
    unmeasured_imputation,
]


def with_variance(spark, source, expression):
    """Return the warehouse with variance set to ``expression``, which may use ``calendar_date``."""
    warehouse = Warehouse.open(spark, source)
    dated_df = with_dates(warehouse.facts(), warehouse.dates, Unmatched.KEEP)
    updated_df = dated_df.withColumn(VARIANCE, expr(expression))
    return warehouse.replacing(FACTS, updated_df.select(warehouse.facts().columns))


def test_models_accept_an_empty_warehouse(spark, empty):
    counts = run_concurrently(
        spark, *[lambda job=job: job(spark, empty).count() for job in MODELS]
    )
    assert counts == [0] * len(MODELS)


def test_models_return_valid_values_on_hostile_data(spark, hostile):
    risk, predictions, effects, clusters, forecast, _, imputed = run_concurrently(
        spark, *[lambda job=job: job(spark, hostile).toPandas() for job in MODELS]
    )
    holdout_count_sql = (
        "SELECT count(*) FROM departure_rows WHERE calendar_date >= '2020-07-01'"
    )
    assert [(len(risk),)] == run_sql(holdout_count_sql, hostile)
    for shares in (
        risk.late_probability,
        forecast.forecast_share,
        imputed.imputed_share,
    ):
        assert len(shares) and shares.between(0, 1).all()
    for values in (predictions.predicted_secs, effects.adjusted_share):
        assert len(values) and np.isfinite(values).all()
    assert set(clusters.cluster_no) == {0, 1, 2, 3}


def test_late_risk_beats_base_rate_without_target_leakage(spark, sample):
    scores = late_risk_model(spark, sample).toPandas()
    y_true = scores.late.astype(float)
    y_prob = scores.late_probability
    auc = (y_prob.rank()[scores.late].mean() - (y_true.sum() + 1) / 2) / (
        1 - y_true
    ).sum()
    base_rate_sql = "SELECT avg(is_late::INT) FROM departure_rows WHERE calendar_date < '2020-07-01'"
    [(base_rate,)] = run_sql(base_rate_sql, sample)
    assert auc > 0.72
    assert ((y_true - y_prob) ** 2).mean() < 0.95 * ((y_true - base_rate) ** 2).mean()

    mask_expr = f"if(calendar_date >= '2020-07-01', {VARIANCE} * 0, {VARIANCE})"
    rescored = late_risk_model(
        spark, with_variance(spark, sample, mask_expr)
    ).toPandas()
    assert np.allclose(np.sort(rescored.late_probability), np.sort(y_prob))


def test_next_timepoint_beats_persistence_baseline(spark, sample):
    keys = ["calendar_date", "trip_key", "stop_sequence"]
    predictions = next_timepoint_model(spark, sample).toPandas().set_index(keys)
    mse = ((predictions.actual_secs - predictions.predicted_secs) ** 2).mean()
    assert (
        mse < 0.85 * ((predictions.actual_secs - predictions.previous_secs) ** 2).mean()
    )

    expected = run_sql(
        """SELECT calendar_date, trip_key, stop_sequence, lag(v) OVER trip, v FROM (
               SELECT DISTINCT ON (calendar_date, trip_key, stop_sequence) * FROM service_readings
               WHERE abs(v) <= 1800 AND calendar_date >= '2020-07-01' AND trip_key IS NOT NULL
               ORDER BY loaded_at DESC, v DESC
           ) WINDOW trip AS (PARTITION BY calendar_date, trip_key ORDER BY stop_sequence)
           QUALIFY lag(stop_sequence) OVER trip = stop_sequence - 1""",
        sample,
    )
    assert_same_rows(
        [(*row[0], *row[1:3]) for row in predictions.itertuples()], expected
    )

    perturb_expr = (
        f"if(calendar_date >= '2020-07-01' AND stop_sequence >= 4, -1, 1) * {VARIANCE}"
    )
    rescored_df = next_timepoint_model(
        spark, with_variance(spark, sample, perturb_expr)
    )
    fourth_stop = (
        rescored_df.where("stop_sequence = 4").toPandas().set_index(keys).predicted_secs
    )
    assert np.allclose(fourth_stop, predictions.predicted_secs[fourth_stop.index])


def test_operator_and_route_effects_solve_the_normal_equations(spark, sample):
    fitted = {
        row[:2]: row[2:] for row in rows_of(operator_route_effects(spark, sample))
    }
    outcomes = run_sql(
        """SELECT user_key, route_key, is_on_time::INT FROM departure_rows
           WHERE month_stamp = '202007' AND user_key IS NOT NULL AND route_key IS NOT NULL""",
        sample,
    )
    design = np.array(
        [
            [key in (("user", u), ("route", r)) for key in fitted]
            for u, r, _ in outcomes
        ],
        float,
    )
    on_time = np.array([outcome for *_, outcome in outcomes])
    effects = np.linalg.solve(
        design.T @ design + 100 * np.eye(len(fitted)),
        design.T @ (on_time - on_time.mean()),
    )
    counts = design.sum(axis=0)
    expected = np.column_stack(
        [counts, design.T @ on_time / counts, on_time.mean() + effects]
    )
    assert counts.sum() == 2 * len(outcomes)
    assert np.allclose(list(fitted.values()), expected, rtol=0, atol=1e-10)


def test_clusters_are_compact_and_numbered_by_punctuality(spark, large_sample):
    profiles = operator_profile_clusters(spark, large_sample).toPandas()
    points = profiles[["early_share", "late_share"]]
    centroids = points.groupby(profiles.cluster_no).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == profiles.cluster_no).mean() >= 0.99
    assert (
        distances.min(axis=1).sum() < 0.4 * ((points - points.mean()) ** 2).sum().sum()
    )
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_identical_profiles_form_a_single_cluster(spark, tmp_path):
    source = write_warehouse(
        tmp_path, [fact(user_key=user) for user in [1, 2] * 100 + [3]]
    )
    profiles_df = operator_profile_clusters(spark, source).select(
        "logon_id", "cluster_no"
    )
    assert rows_of(profiles_df) == [("101", 0), ("102", 0)]


def test_forecast_is_comparable_to_pooled_baseline_without_leakage(spark, large_sample):
    forecast = rows_of(route_daily_forecast(spark, large_sample))
    pooled_sql = """SELECT route_farebox_id, sum(on_time) / sum(departures) FROM route_days
                 WHERE calendar_date < '2020-08-01' GROUP BY 1"""
    pooled = dict(run_sql(pooled_sql, large_sample))
    assert len(forecast) == 14 * len(pooled)
    sse = sum(
        n * (actual - predicted) ** 2 for _, _, n, actual, predicted in forecast if n
    )
    baseline_sse = sum(
        n * (actual - pooled[route]) ** 2 for route, _, n, actual, _ in forecast if n
    )
    assert sse <= 1.05 * baseline_sse

    mask_expr = f"if(calendar_date >= '2020-08-01', 999, {VARIANCE})"
    masked_forecast = rows_of(
        route_daily_forecast(spark, with_variance(spark, large_sample, mask_expr))
    )
    assert [row[-1] for row in masked_forecast] == pytest.approx(
        [row[-1] for row in forecast]
    )


def test_change_points_detect_level_shift_and_ignore_transients(spark, tmp_path):
    rng = random.Random(5)
    start_date = date(2020, 4, 1)
    facts = []
    for offset, route in product(range(120), (1, 2, 4, None)):
        retimed = route == 1 and offset >= 60
        road_works = route == 2 and 50 <= offset < 55
        storm = offset in (20, 21, 90)
        late_prob = 0.6 if storm or road_works else 0.3 if retimed else 0.08
        day = start_date + timedelta(days=offset)
        facts += [
            fact(day, 300 * (rng.random() < late_prob), route_key=route)
            for _ in range(80)
        ]

    [change] = route_change_points(spark, write_warehouse(tmp_path, facts)).collect()
    assert change.route_farebox_id == 2
    assert abs((change.change_date - start_date).days - 60) <= 2
    assert change.shift == pytest.approx(-0.22, abs=0.04)
    assert change.false_alarm_chance < 0.001 and change.significant


def test_change_points_detect_start_and_end_of_five_week_shift(spark, tmp_path):
    start_date = date(2020, 4, 1)
    facts = []
    for offset, route in product(range(120), (1, 2, 4)):
        late_count = 8 if route == 1 and 45 <= offset < 80 else 1
        day = start_date + timedelta(days=offset)
        facts += [fact(day, 300 * (i < late_count), route_key=route) for i in range(20)]

    changes_df = route_change_points(spark, write_warehouse(tmp_path, facts))
    assert sorted(
        rows_of(changes_df.select("change_date", F.round("shift", 2), "significant"))
    ) == [
        (date(2020, 5, 16), -0.35, True),
        (date(2020, 6, 20), 0.35, True),
    ]


def test_stable_routes_have_no_significant_change_points(spark, tmp_path):
    source = write_warehouse(tmp_path, [], routes=[(key, key) for key in range(50)])
    warehouse = Warehouse.open(spark, source)
    dates_df = warehouse.dates.where(
        "calendar_date BETWEEN '2020-04-01' AND '2020-08-13'"
    )
    facts_df = dates_df.selectExpr(
        "date_key", "explode(sequence(0, 4999)) AS n"
    ).selectExpr(
        "date_key",
        "1 AS pattern_key",
        "1 AS user_key",
        "n % 50 AS route_key",
        f"if(pmod(xxhash64(date_key, n), 100) < 15, 300, 0) AS {VARIANCE}",
    )
    candidates = route_change_points(
        spark, warehouse.replacing(FACTS, facts_df)
    ).collect()
    assert not any(row.significant for row in candidates)


def test_estimates_recover_masked_measurements(spark, sample):
    mask_expr = f"if(pmod(hash(adherence_key), 5) = 0, NULL, {VARIANCE})"
    estimates = unmeasured_estimates(
        spark, with_variance(spark, sample, mask_expr)
    ).toPandas()
    ground_truth = dict(
        run_sql("SELECT adherence_key, v FROM facts WHERE abs(v) <= 1800", sample)
    )
    masked = estimates.assign(secs=estimates.adherence_key.map(ground_truth)).dropna(
        subset=["secs", "on_time_chance"]
    )
    on_time = masked.secs.between(-59, 299)
    assert len(masked) > 2000
    assert (
        (masked.secs - masked.estimated_secs) ** 2
    ).mean() < 0.35 * masked.secs.var()
    assert masked.on_time_chance.mean() == pytest.approx(on_time.mean(), abs=0.015)
    assert ((on_time - masked.on_time_chance) ** 2).mean() < 0.65 * on_time.var()


def test_imputing_stops_of_late_trip_lowers_on_time_share(spark, tmp_path):
    trips = {1: [900, None, None, 900], 2: [0, 0, 0, 0], 3: [None, None]}
    facts = [
        fact(
            secs=secs, trip_key=trip, stop_sequence=stop, user_key=2 if trip == 3 else 1
        )
        for trip, readings in trips.items()
        for stop, secs in enumerate(readings, 1)
    ]
    imputed_df = unmeasured_imputation(spark, write_warehouse(tmp_path, facts)).select(
        "logon_id",
        "unmeasured",
        "estimated_from_trip",
        "measured_share",
        "imputed_share",
    )
    assert_same_rows(
        rows_of(imputed_df), [("101", 2, 2, 4 / 6, 4 / 8), ("102", 2, 0, None, None)]
    )


def test_estimates_are_invariant_to_stop_sequence_offset(spark, tmp_path):
    def compute_estimates(first_stop):
        trips = {1: [900, None, None, 300], 2: [0, 0, 0, 0], 3: [None, None, None, 600]}
        facts = [
            fact(secs=secs, trip_key=trip, stop_sequence=stop)
            for trip, readings in trips.items()
            for stop, secs in enumerate(readings, first_stop)
        ]
        estimates_df = unmeasured_estimates(
            spark, write_warehouse(tmp_path / str(first_stop), facts)
        )
        stop_offset = col("stop_sequence") - first_stop
        estimate_cols = ("method", "estimated_secs", "on_time_chance")
        return rows_of(estimates_df.select("trip_key", stop_offset, *estimate_cols))

    within_block, across_blocks = run_concurrently(
        spark, lambda: compute_estimates(1), lambda: compute_estimates(1022)
    )
    assert [row[2] for row in within_block] == ["between"] * 2 + ["nearest"] * 3
    assert_same_rows(across_blocks, within_block)
