SELECT vehicle_key, month_stamp, count(*) AS departures,
       count(*) FILTER (size > 1800) AS implausible,
       count(*) FILTER (size BETWEEN 2700 AND 4500) AS hour_off,
       count(*) FILTER (size BETWEEN 85500 AND 87300) AS day_off,
       count(*) FILTER (len([
           slip FOR slip IN [-86400, -3600, 3600, 86400] IF v > slip - 60 AND v < slip + 300
       ]) > 0) AS on_time_if_reset
FROM (SELECT *, abs(v::BIGINT) AS size FROM departure_rows)
WHERE vehicle_key IS NOT NULL AND month_stamp IS NOT NULL
GROUP BY 1, 2 HAVING implausible > 0
