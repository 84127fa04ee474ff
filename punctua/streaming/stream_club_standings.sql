SELECT month_stamp, user_report_label, logon_id, departures, on_time, in_club FROM operator_months
