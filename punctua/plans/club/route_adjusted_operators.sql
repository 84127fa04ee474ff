SELECT user_report_label, logon_id, count(*) AS departures, count(*) FILTER (is_on_time) AS on_time,
       sum(cell_share) AS expected_on_time,
       on_time / nullif(expected_on_time, 0) AS performance_ratio
FROM (
    SELECT *, avg(is_on_time::INT) OVER (PARTITION BY route_key, hour(scheduled_at)) AS cell_share
    FROM departure_rows WHERE month_stamp = '202007'
) d
LEFT JOIN dim_user u ON d.user_key IS NOT DISTINCT FROM u.user_key
GROUP BY 1, 2
