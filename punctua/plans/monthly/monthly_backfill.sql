SELECT month_stamp, if(grouping(route_farebox_id) = 1, 'TOTAL', route_farebox_id::VARCHAR) AS route,
       round_even(sum(is_on_time::INT) / count(*) / 0.01, 0)::INT || '%' AS on_time_pct,
       round_even(sum(is_early::INT) / count(*) / 0.01, 0)::INT || '%' AS early_pct,
       round_even(sum(is_late::INT) / count(*) / 0.01, 0)::INT || '%' AS late_pct
FROM (SELECT range::VARCHAR AS month_stamp FROM range(202001, 202008))
LEFT JOIN route_departures USING (month_stamp)
GROUP BY month_stamp, ROLLUP (route_farebox_id)
HAVING count(v) > 0 OR grouping(route_farebox_id) = 1
