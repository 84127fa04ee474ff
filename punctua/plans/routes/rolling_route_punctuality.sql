WITH spine AS (
    SELECT route_farebox_id,
           unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
               AS day
    FROM route_days GROUP BY 1
), history AS (
    SELECT s.*, d.departures, d.on_time, day - calendar_date AS age
    FROM spine s
    JOIN route_days d ON s.route_farebox_id IS NOT DISTINCT FROM d.route_farebox_id
        AND calendar_date <= day
)
SELECT route_farebox_id, day AS calendar_date,
       coalesce(sum(h.departures) FILTER (age = 0), 0)::BIGINT AS departures,
       sum(on_time) FILTER (age < 7) / sum(h.departures) FILTER (age < 7) AS share_7_days,
       sum(on_time) FILTER (age < dayofmonth(day))
           / sum(h.departures) FILTER (age < dayofmonth(day)) AS share_month_to_date
FROM history h GROUP BY 1, 2
