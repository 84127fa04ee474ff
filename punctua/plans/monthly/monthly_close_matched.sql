SELECT 'club' AS report, user_report_label AS subject, logon_id, count(*) AS departures,
       round_even(count(*) FILTER (is_on_time) / count(*) / 0.01, 0)::INT || '%' AS on_time_pct,
       NULL::VARCHAR AS early_pct, NULL::VARCHAR AS late_pct
FROM operator_departures WHERE month_stamp = '202006' AND known
GROUP BY user_report_label, logon_id
HAVING count(*) >= 675 AND 200 * count(*) FILTER (is_on_time) > 179 * count(*)
UNION ALL
SELECT 'routes', if(grouping(route_farebox_id) = 1, 'TOTAL', route_farebox_id::VARCHAR), NULL, NULL,
       round_even(sum(is_on_time::INT) / count(*) / 0.01, 0)::INT || '%',
       round_even(sum(is_early::INT) / count(*) / 0.01, 0)::INT || '%',
       round_even(sum(is_late::INT) / count(*) / 0.01, 0)::INT || '%'
FROM route_departures WHERE month_stamp = '202006' AND known
GROUP BY ROLLUP (route_farebox_id)
