SELECT vehicle_key, scheduled_at, timepoint_key, depart_time_variance_secs,
       CASE WHEN v <= -60 THEN 'early' WHEN v >= 300 THEN 'late' ELSE 'on_time' END AS punctuality
FROM facts WHERE vehicle_key IS NOT NULL AND scheduled_at IS NOT NULL AND v IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vehicle_key
    ORDER BY scheduled_at DESC, loaded_at DESC, v DESC, timepoint_key DESC NULLS LAST
) = 1
