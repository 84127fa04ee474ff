WITH visits AS (
    SELECT trip_key, stop_sequence::BIGINT AS place, timepoint_key, v::BIGINT AS secs
    FROM service_readings
    WHERE trip_key IS NOT NULL AND stop_sequence IS NOT NULL AND timepoint_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_key, stop_sequence ORDER BY loaded_at DESC, v DESC, timepoint_key DESC
    ) = 1
)
SELECT a.timepoint_key AS from_timepoint_key, b.timepoint_key AS to_timepoint_key,
       count(*) AS traversals, avg(b.secs - a.secs) AS mean_gain_secs,
       list_sort(list(b.secs - a.secs))[(count(*) + 1) // 2] AS median_gain_secs,
       count(*) FILTER (a.secs < 300 AND b.secs >= 300) AS turned_late
FROM visits a JOIN visits b ON a.trip_key = b.trip_key AND a.place + 1 = b.place
GROUP BY 1, 2
