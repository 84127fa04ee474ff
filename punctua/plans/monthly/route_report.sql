WITH counts AS (
    SELECT route_farebox_id, grouping(route_farebox_id) AS is_total, count(*) AS departures,
           count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_early) AS early,
           count(*) FILTER (is_late) AS late
    FROM route_departures WHERE month_stamp = '202007' GROUP BY ROLLUP (route_farebox_id)
)
SELECT row_number() OVER (ORDER BY is_total, route_farebox_id NULLS LAST) AS row_no,
       if(is_total = 1, 'TOTAL', route_farebox_id::VARCHAR) AS route,
       departures, on_time, early, late,
       round_even(on_time / nullif(departures, 0) / 0.01, 0)::INT || '%' AS on_time_pct,
       round_even(early / nullif(departures, 0) / 0.01, 0)::INT || '%' AS early_pct,
       round_even(late / nullif(departures, 0) / 0.01, 0)::INT || '%' AS late_pct
FROM counts
