SELECT 'club' AS report, user_report_label AS subject, logon_id, departures,
       round_even(on_time / departures / 0.01, 0)::INT || '%' AS on_time_pct,
       NULL::VARCHAR AS early_pct, NULL::VARCHAR AS late_pct
FROM operator_months
WHERE month_stamp = '202006' AND departures >= 300 AND 200 * on_time >= 179 * departures
UNION ALL
SELECT 'routes', if(grouping(route_farebox_id) = 1, 'TOTAL', route_farebox_id::VARCHAR), NULL, NULL,
       round_even(sum(is_on_time::INT) / count(*) / 0.01, 0)::INT || '%',
       round_even(sum(is_early::INT) / count(*) / 0.01, 0)::INT || '%',
       round_even(sum(is_late::INT) / count(*) / 0.01, 0)::INT || '%'
FROM route_departures WHERE month_stamp = '202006'
GROUP BY ROLLUP (route_farebox_id)
