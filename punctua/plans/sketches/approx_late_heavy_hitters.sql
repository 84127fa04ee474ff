SELECT route_key, timepoint_key, hour(scheduled_at)::INT AS hour_of_day, count(*) AS late_estimate
FROM departure_rows
WHERE is_late AND route_key IS NOT NULL AND timepoint_key IS NOT NULL AND scheduled_at IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY 10000 * late_estimate >= 15 * sum(late_estimate) OVER ()
