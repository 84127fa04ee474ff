WITH spans AS (
    SELECT *, min(scheduled_at) OVER trip AS began, max(scheduled_at) OVER trip AS ended
    FROM service_readings
    WHERE date_key IS NOT NULL AND vehicle_key IS NOT NULL AND trip_key IS NOT NULL
      AND scheduled_at IS NOT NULL
    WINDOW trip AS (PARTITION BY date_key, vehicle_key, trip_key)
), trips AS (
    SELECT date_key, vehicle_key, trip_key, began, ended,
           bool_or(v >= 300 AND scheduled_at = began) AS late_start,
           bool_or(v >= 300 AND scheduled_at = ended) AS late_end
    FROM spans GROUP BY ALL
), paired AS (
    SELECT *, lead(began) OVER day AS next_began, lead(late_start) OVER day AS next_late
    FROM trips WINDOW day AS (PARTITION BY date_key, vehicle_key ORDER BY began, trip_key)
)
SELECT floor((epoch_us(next_began) - epoch_us(ended)) / 60000000)::BIGINT AS layover_minutes,
       count(*) AS pairs, count(*) FILTER (late_end) AS ended_late,
       count(*) FILTER (late_end AND next_late) AS carried_over
FROM paired WHERE next_began IS NOT NULL GROUP BY 1
