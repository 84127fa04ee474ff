SELECT month_stamp, route_farebox_id, count(*) FILTER (timely) AS first_departures,
       count(*) FILTER (timely AND is_on_time) AS first_on_time,
       count(*) AS departures, count(*) FILTER (is_on_time) AS on_time,
       on_time / departures - first_on_time / nullif(first_departures, 0) AS share_change
FROM (
    SELECT *, loaded_at < date_trunc('month', calendar_date) + INTERVAL 1 MONTH AS timely
    FROM route_departures WHERE calendar_date IS NOT NULL
)
GROUP BY 1, 2
