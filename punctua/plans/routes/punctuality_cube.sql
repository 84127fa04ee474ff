SELECT grouping(month_stamp, route_farebox_id, day_type)::INT AS grouping_level,
       month_stamp, route_farebox_id, day_type, count(*) AS departures,
       count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_early) AS early,
       count(*) FILTER (is_late) AS late,
       on_time / nullif(departures, 0) AS on_time_share
FROM route_departures WHERE calendar_date IS NOT NULL
GROUP BY CUBE (month_stamp, route_farebox_id, day_type)
