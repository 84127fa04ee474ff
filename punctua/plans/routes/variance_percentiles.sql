SELECT month_stamp, route_farebox_id, n AS departures, sorted[1] AS min_secs,
       sorted[(10 * n + 99) // 100] AS p10_secs, sorted[(50 * n + 99) // 100] AS p50_secs,
       sorted[(90 * n + 99) // 100] AS p90_secs, sorted[(99 * n + 99) // 100] AS p99_secs,
       sorted[n] AS max_secs
FROM (
    SELECT month_stamp, route_farebox_id, count(*) AS n, list(v ORDER BY v) AS sorted
    FROM route_departures WHERE month_stamp IS NOT NULL GROUP BY 1, 2
)
