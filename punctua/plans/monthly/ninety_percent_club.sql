SELECT row_number() OVER (ORDER BY user_report_label NULLS LAST, logon_id NULLS LAST) AS row_no,
       user_report_label, logon_id, departures, on_time, early, late,
       round_even(on_time / departures / 0.01, 0)::INT || '%' AS on_time_pct
FROM operator_months WHERE month_stamp = '202007' AND in_club
