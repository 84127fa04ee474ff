WITH visits AS (
    SELECT * FROM service_readings
    WHERE calendar_date IS NOT NULL AND vehicle_key IS NOT NULL AND scheduled_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_key, calendar_date, scheduled_at
        ORDER BY loaded_at DESC, v DESC, timepoint_key DESC NULLS LAST
    ) = 1
), numbered AS (
    SELECT *, row_number() OVER day AS place, lead(v) OVER day IS NOT NULL AS followed
    FROM visits WINDOW day AS (PARTITION BY vehicle_key, calendar_date ORDER BY scheduled_at)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY vehicle_key, calendar_date ORDER BY place)
        AS island
    FROM numbered WHERE v >= 300
)
SELECT vehicle_key, calendar_date, min(scheduled_at) AS started_at, max(scheduled_at) AS ended_at,
       first(timepoint_key ORDER BY place) AS origin_timepoint_key, count(*) AS late_visits,
       max(v) AS peak_secs, bool_and(followed) AS recovered
FROM islands GROUP BY vehicle_key, calendar_date, island
