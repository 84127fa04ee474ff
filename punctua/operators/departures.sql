-- Every fact with its service day, the departures among them, and those with operator or route.
WITH facts AS (
    SELECT f.* EXCLUDE (coordinate_list, timepoint_geom), d.calendar_date, d.day_type,
           strftime(d.calendar_date, '%Y%m') AS month_stamp, f.depart_time_variance_secs AS v
    FROM fact_timepoint_adherence f LEFT JOIN dim_date d USING (date_key)
), departure_rows AS (
    SELECT f.*, p.deadhead_ind, p.pattern_label, p.direction_name, p.loaded_at AS loaded_at_pattern,
           v <= -60 AS is_early, v >= 300 AS is_late, v > -60 AND v < 300 AS is_on_time
    FROM facts f JOIN dim_pattern p ON f.pattern_key IS NOT DISTINCT FROM p.pattern_key
    WHERE p.deadhead_ind = 0 AND v IS NOT NULL
), operator_departures AS (
    SELECT d.*, u.user_report_label, u.logon_id, u.known IS NOT NULL AS known
    FROM departure_rows d
    LEFT JOIN (SELECT *, true AS known FROM dim_user) u
        ON d.user_key IS NOT DISTINCT FROM u.user_key
), route_departures AS (
    SELECT d.*, r.route_farebox_id, r.known IS NOT NULL AS known
    FROM departure_rows d
    LEFT JOIN (SELECT *, true AS known FROM dim_route) r
        ON d.route_key IS NOT DISTINCT FROM r.route_key
), operator_months AS (
    SELECT month_stamp, user_report_label, logon_id, count(*) AS departures,
           count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_early) AS early,
           count(*) FILTER (is_late) AS late,
           departures >= 675 AND 200 * on_time >= 179 * departures AS in_club
    FROM operator_departures WHERE month_stamp IS NOT NULL GROUP BY 1, 2, 3
), route_days AS (
    SELECT calendar_date, route_farebox_id, count(*) AS departures,
           count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_early) AS early,
           count(*) FILTER (is_late) AS late
    FROM route_departures WHERE calendar_date IS NOT NULL GROUP BY 1, 2
), service_readings AS (
    SELECT * FROM facts f
    WHERE v IS NOT NULL AND EXISTS (
        SELECT 1 FROM dim_pattern p
        WHERE p.deadhead_ind = 0 AND p.pattern_key IS NOT DISTINCT FROM f.pattern_key
    )
)
