SELECT user_report_label, logon_id, count(*) AS departures,
       count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_early) AS early,
       count(*) FILTER (is_late) AS late, on_time / departures AS on_time_share,
       departures * 31 // 14 AS projected_departures,
       projected_departures >= 675 AND 200 * on_time >= 179 * departures AS on_course
FROM operator_departures WHERE calendar_date BETWEEN DATE '2020-08-01' AND DATE '2020-08-14'
GROUP BY 1, 2
