SELECT user_report_label, logon_id, departures, on_time, early, late,
       on_time / departures AS on_time_share
FROM operator_months WHERE month_stamp = '202007'
