SELECT route_farebox_id,
       time_bucket(INTERVAL 15 MINUTES, scheduled_at + to_seconds(v)) - to_minutes(minutes_back)
           AS window_start,
       count(*) AS departures, count(*) FILTER (is_late) AS late
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM route_departures)
WHERE scheduled_at IS NOT NULL
GROUP BY 1, 2 HAVING departures >= 10 AND 2 * late >= departures
