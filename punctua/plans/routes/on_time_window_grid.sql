SELECT route_farebox_id, early_limit, late_limit, count(*) AS departures,
       count(*) FILTER (v > early_limit AND v < late_limit) AS on_time,
       count(*) FILTER (v <= early_limit) AS early, count(*) FILTER (v >= late_limit) AS late,
       on_time / departures AS on_time_share
FROM (
    SELECT *, unnest([180, 300, 420, 600]) AS late_limit
    FROM (SELECT *, unnest([-120, -60, -1]) AS early_limit FROM route_departures)
)
WHERE month_stamp = '202007' GROUP BY 1, 2, 3
