SELECT adherence_key, date_key, pattern_key, user_key, route_key, depart_time_variance_secs,
       trip_key, vehicle_key, timepoint_key, stop_sequence, scheduled_at, loaded_at,
       deadhead_ind, pattern_label, direction_name, loaded_at_pattern,
       logon_id, user_report_label, calendar_date,
       is_late::INT AS late, is_early::INT AS early, is_on_time::INT AS on_time
FROM operator_departures
WHERE month_stamp = '202007' AND user_report_label = 'Quorvane, Ilzabet'
