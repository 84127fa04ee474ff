WITH gaps AS (
    SELECT *, scheduled_at > lag(scheduled_at) OVER seat + INTERVAL 30 MINUTES AS opens
    FROM facts WHERE user_key IS NOT NULL AND vehicle_key IS NOT NULL AND scheduled_at IS NOT NULL
    WINDOW seat AS (PARTITION BY user_key, vehicle_key ORDER BY scheduled_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER seat AS shift_no
    FROM gaps WINDOW seat AS (PARTITION BY user_key, vehicle_key ORDER BY scheduled_at)
)
SELECT user_key, vehicle_key, min(scheduled_at) AS shift_start, max(scheduled_at) AS shift_end,
       count(*) AS fact_rows, count(v) AS measured, count(*) FILTER (v > -60 AND v < 300) AS on_time
FROM numbered GROUP BY user_key, vehicle_key, shift_no
