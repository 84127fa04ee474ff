SELECT trip_key, count(*) AS visits, arg_min(v, stop_sequence) AS first_secs,
       arg_max(v, stop_sequence) AS last_secs,
       CASE WHEN min(v) > -60 AND max(v) < 300 THEN 'on_time'
            WHEN first_secs >= 300 AND last_secs >= 300 THEN 'stayed_late'
            WHEN last_secs >= 300 THEN 'fell_late'
            WHEN max(v) >= 300 THEN 'recovered'
            ELSE 'ran_early' END AS outcome
FROM (
    SELECT * FROM service_readings WHERE trip_key IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_key, stop_sequence ORDER BY loaded_at DESC, v DESC
    ) = 1
)
GROUP BY 1
