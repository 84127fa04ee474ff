SELECT DISTINCT adherence_key, date_key, pattern_key, user_key, route_key, depart_time_variance_secs
FROM fact_timepoint_adherence
