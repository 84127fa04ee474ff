"""Registry of the jobs exposed by the CLI, keyed by name."""

from punctua.plans.club import evidence, membership, rankings, thresholds
from punctua.plans.loading import corrections, export_lines, extracts, refresh, stores
from punctua.plans.models import habits, imputation, predictions, route_series
from punctua.plans.monthly import (
    backfill,
    close,
    operators,
    restatement,
    routes,
    stored_closes,
)
from punctua.plans.quality import (
    coverage,
    feeds,
    integrity,
    legacy_windows,
    missing_stops,
    staff,
)
from punctua.plans.routes import profiles, timepoints, trends
from punctua.plans.sketches import summaries
from punctua.plans.trips import progress, supply, transfers, vehicles
from punctua.streaming import boards, landing, shifts

JOBS = {
    job.__name__: job
    for job in (
        close.monthly_close,
        close.monthly_close_matched,
        close.prior_month_board,
        stored_closes.stored_month_close,
        stored_closes.refreshed_month_close,
        operators.operator_report,
        operators.ninety_percent_club,
        operators.operator_detail,
        operators.operator_detail_files,
        operators.operator_csv_dialects,
        routes.route_report,
        routes.route_report_with_total,
        routes.system_report,
        backfill.monthly_backfill,
        restatement.late_rows_restatement,
        extracts.two_month_extract,
        extracts.classified_facts,
        extracts.database_extract,
        export_lines.export_ingest,
        corrections.corrections_merge,
        corrections.corrections_impact,
        refresh.warehouse_refresh,
        stores.daily_store_merge,
        stores.waiting_facts,
        stores.latest_version_upsert,
        stores.month_to_date_operators,
        coverage.date_coverage,
        coverage.daily_counts,
        coverage.route_coverage_gaps,
        coverage.daily_volume_check,
        missing_stops.missing_timepoints,
        legacy_windows.legacy_window_audit,
        integrity.key_integrity_audit,
        integrity.exclusion_funnel,
        integrity.repeated_rows_impact,
        feeds.unmeasured_vehicles,
        feeds.load_lag_profile,
        feeds.clock_faults,
        staff.overlapping_logons,
        staff.operator_identity_groups,
        membership.club_history,
        membership.club_streaks,
        membership.club_turnover,
        thresholds.club_threshold_grid,
        thresholds.club_shortfall,
        thresholds.rule_reconciliation,
        evidence.club_evidence_export,
        evidence.audit_sample,
        rankings.top_operators_by_route,
        rankings.route_adjusted_operators,
        trends.rolling_route_punctuality,
        trends.route_day_anomalies,
        trends.route_month_change,
        profiles.punctuality_cube,
        profiles.route_hour_profile,
        profiles.variance_percentiles,
        profiles.on_time_window_grid,
        timepoints.worst_timepoints,
        timepoints.schedule_retiming,
        timepoints.late_corridors,
        progress.trip_outcomes,
        progress.segment_delay_gain,
        vehicles.layover_recovery,
        vehicles.late_episodes,
        vehicles.headway_bunching,
        transfers.missed_connections,
        supply.service_supplied,
        summaries.approx_variance_quantiles,
        summaries.approx_distinct_trips,
        summaries.approx_late_heavy_hitters,
        predictions.late_risk_model,
        predictions.next_timepoint_model,
        habits.operator_route_effects,
        habits.operator_profile_clusters,
        route_series.route_daily_forecast,
        route_series.route_change_points,
        imputation.unmeasured_estimates,
        imputation.unmeasured_imputation,
        boards.stream_route_daily,
        boards.stream_club_standings,
        boards.stream_late_alerts,
        boards.stream_vehicle_status,
        shifts.stream_operator_shifts,
        landing.stream_drop_resent,
        landing.stream_correction_matches,
    )
}
