SELECT route_farebox_id, (row_number() OVER (
           PARTITION BY route_farebox_id
           ORDER BY on_time_share DESC, departures DESC,
                    user_report_label NULLS LAST, logon_id NULLS LAST
       ))::INT AS place,
       user_report_label, logon_id, departures, on_time, on_time_share
FROM (
    SELECT route_farebox_id, user_report_label, logon_id, count(*) AS departures,
           count(*) FILTER (is_on_time) AS on_time, on_time / departures AS on_time_share
    FROM route_departures d LEFT JOIN dim_user u ON d.user_key IS NOT DISTINCT FROM u.user_key
    WHERE month_stamp = '202007' GROUP BY 1, 2, 3 HAVING departures >= 50
)
QUALIFY place <= 5
