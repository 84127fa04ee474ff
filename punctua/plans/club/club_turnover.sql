SELECT coalesce(a.user_report_label, b.user_report_label) AS user_report_label,
       coalesce(a.logon_id, b.logon_id) AS logon_id,
       coalesce(a.departures, 0) AS prior_departures, coalesce(a.on_time, 0) AS prior_on_time,
       coalesce(b.departures, 0) AS departures, coalesce(b.on_time, 0) AS on_time,
       CASE WHEN a.in_club AND b.in_club THEN 'stayed'
            WHEN b.in_club THEN 'joined'
            WHEN b.departures IS NULL THEN 'left_idle'
            WHEN b.departures < 675 THEN 'left_volume'
            ELSE 'left_share' END AS movement
FROM (SELECT * FROM operator_months WHERE month_stamp = '202006') a
FULL JOIN (SELECT * FROM operator_months WHERE month_stamp = '202007') b
    ON a.user_report_label IS NOT DISTINCT FROM b.user_report_label
    AND a.logon_id IS NOT DISTINCT FROM b.logon_id
WHERE a.in_club OR b.in_club
