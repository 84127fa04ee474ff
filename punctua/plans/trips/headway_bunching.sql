WITH passings AS (
    SELECT * FROM service_readings
    WHERE calendar_date IS NOT NULL AND pattern_key IS NOT NULL AND timepoint_key IS NOT NULL
      AND trip_key IS NOT NULL AND scheduled_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY calendar_date, pattern_key, timepoint_key, trip_key
        ORDER BY loaded_at DESC, v DESC, scheduled_at DESC
    ) = 1
), gaps AS (
    SELECT pattern_key, timepoint_key,
           (epoch_us(scheduled_at) - epoch_us(lag(scheduled_at) OVER day)) // 1000000 AS planned,
           planned + v - lag(v) OVER day AS actual
    FROM passings
    WINDOW day AS (
        PARTITION BY calendar_date, pattern_key, timepoint_key ORDER BY scheduled_at, trip_key
    )
)
SELECT pattern_key, timepoint_key, count(*) AS pairs,
       count(*) FILTER (4 * actual < planned) AS bunched, count(*) FILTER (actual < 0) AS overtaken,
       avg(abs(actual - planned)) AS mean_deviation_secs
FROM gaps WHERE planned > 0 GROUP BY 1, 2
