SELECT d.user_report_label, d.logon_id, row_number() OVER so_far AS departure_no,
       calendar_date, scheduled_at, adherence_key, depart_time_variance_secs,
       (sum(is_on_time::INT) OVER so_far)::BIGINT AS on_time_so_far
FROM operator_departures d
JOIN operator_months m ON m.month_stamp = d.month_stamp
    AND m.user_report_label IS NOT DISTINCT FROM d.user_report_label
    AND m.logon_id IS NOT DISTINCT FROM d.logon_id
WHERE d.month_stamp = '202007' AND in_club
WINDOW so_far AS (
    PARTITION BY d.user_report_label, d.logon_id
    ORDER BY calendar_date, scheduled_at NULLS LAST, adherence_key, v ROWS UNBOUNDED PRECEDING
)
