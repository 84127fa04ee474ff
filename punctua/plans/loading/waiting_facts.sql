SELECT dimension, missing_key, count(*) AS fact_rows, count(v) AS measured_rows,
       count(DISTINCT loaded_at::DATE) AS load_days, min(loaded_at::DATE) AS first_load_day,
       max(loaded_at::DATE) AS last_load_day
FROM (
    SELECT 'dim_date' AS dimension, date_key AS missing_key, v, loaded_at
    FROM facts WHERE calendar_date IS NULL
    UNION ALL
    SELECT 'dim_pattern', pattern_key, v, loaded_at FROM facts f
    WHERE NOT EXISTS (
        SELECT 1 FROM dim_pattern p WHERE p.pattern_key IS NOT DISTINCT FROM f.pattern_key
    )
) GROUP BY 1, 2
