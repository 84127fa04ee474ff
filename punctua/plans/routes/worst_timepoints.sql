SELECT month_stamp, route_farebox_id,
       (row_number() OVER (route_month ORDER BY early + late DESC, timepoint_key))::INT AS place,
       timepoint_key, departures, early, late,
       (early + late) / sum(early + late) OVER route_month AS miss_share
FROM (
    SELECT month_stamp, route_farebox_id, timepoint_key, count(*) AS departures,
           count(*) FILTER (is_early) AS early, count(*) FILTER (is_late) AS late
    FROM route_departures WHERE month_stamp IS NOT NULL AND timepoint_key IS NOT NULL
    GROUP BY 1, 2, 3 HAVING early + late > 0
)
WINDOW route_month AS (PARTITION BY month_stamp, route_farebox_id)
QUALIFY place <= 3
