SELECT month_stamp, user_report_label, logon_id,
       count(*) AS departures, count(*) FILTER (is_on_time) AS on_time,
       count(*) FILTER (known) AS matched_departures,
       count(*) FILTER (known AND is_on_time) AS matched_on_time,
       departures >= 675 AND 200 * on_time >= 179 * departures AS in_default,
       matched_departures >= 675 AND 200 * matched_on_time > 179 * matched_departures AS in_strict
FROM operator_departures WHERE month_stamp IS NOT NULL
GROUP BY 1, 2, 3 HAVING in_default OR in_strict
