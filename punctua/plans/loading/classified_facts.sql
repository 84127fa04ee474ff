SELECT adherence_key, calendar_date, deadhead_ind, user_report_label, logon_id, route_farebox_id,
       depart_time_variance_secs, v >= 300 AS late, v <= -60 AS early,
       v > -60 AND v < 300 AS on_time
FROM facts f
LEFT JOIN dim_pattern p ON f.pattern_key IS NOT DISTINCT FROM p.pattern_key
LEFT JOIN dim_user u ON f.user_key IS NOT DISTINCT FROM u.user_key
LEFT JOIN dim_route r ON f.route_key IS NOT DISTINCT FROM r.route_key
