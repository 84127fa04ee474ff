SELECT route_farebox_id, direction_name, hour(scheduled_at)::INT AS hour_of_day,
       count(*) AS departures,
       count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_early) AS early,
       count(*) FILTER (is_late) AS late,
       avg(v) AS mean_variance_secs
FROM route_departures GROUP BY 1, 2, 3
