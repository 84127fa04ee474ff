SELECT route_farebox_id,
       lag(calendar_date) OVER (PARTITION BY route_farebox_id ORDER BY calendar_date) + 1
           AS gap_start,
       calendar_date - 1 AS gap_end, (calendar_date - gap_start)::INT AS gap_days
FROM (
    SELECT DISTINCT route_farebox_id, calendar_date
    FROM facts f LEFT JOIN dim_route r ON f.route_key IS NOT DISTINCT FROM r.route_key
    WHERE calendar_date IS NOT NULL
)
QUALIFY gap_days > 0
