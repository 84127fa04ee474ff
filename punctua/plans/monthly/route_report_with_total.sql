SELECT row_number() OVER (
           ORDER BY grouping(route_farebox_id), route_farebox_id NULLS LAST
       ) AS row_no,
       if(grouping(route_farebox_id) = 1, 'TOTAL', route_farebox_id::VARCHAR) AS route,
       round_even(sum(is_on_time::INT) / count(*) / 0.01, 0)::INT || '%' AS on_time_pct,
       round_even(sum(is_early::INT) / count(*) / 0.01, 0)::INT || '%' AS early_pct,
       round_even(sum(is_late::INT) / count(*) / 0.01, 0)::INT || '%' AS late_pct
FROM route_departures WHERE month_stamp = '202007' GROUP BY ROLLUP (route_farebox_id)
