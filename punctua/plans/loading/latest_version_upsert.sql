SELECT adherence_key, date_key, pattern_key, user_key, route_key, depart_time_variance_secs,
       loaded_at
FROM facts
QUALIFY row_number() OVER (
    PARTITION BY adherence_key
    ORDER BY loaded_at DESC, v DESC NULLS LAST, user_key DESC NULLS LAST,
             pattern_key DESC NULLS LAST, date_key DESC NULLS LAST, route_key DESC NULLS LAST
) = 1
