WITH visits AS (
    SELECT timepoint_key, route_key, trip_key, scheduled_at, v,
           scheduled_at + to_seconds(v) AS left_at
    FROM service_readings
    WHERE timepoint_key IS NOT NULL AND route_key IS NOT NULL AND trip_key IS NOT NULL
        AND scheduled_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY timepoint_key, route_key, trip_key, scheduled_at
        ORDER BY loaded_at DESC, v DESC
    ) = 1
), connected AS (
    SELECT f.timepoint_key, f.route_key AS from_route_key, o.route_key AS to_route_key,
           o.left_at < f.left_at AS is_missed, f.v AS feeder_secs, o.v AS onward_secs
    FROM visits f JOIN visits o
        ON o.timepoint_key = f.timepoint_key AND o.route_key <> f.route_key
        AND o.scheduled_at BETWEEN f.scheduled_at + INTERVAL 2 MINUTE
                               AND f.scheduled_at + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY f.timepoint_key, f.route_key, f.trip_key, f.scheduled_at, o.route_key
        ORDER BY o.scheduled_at, o.trip_key
    ) = 1
)
SELECT timepoint_key, from_route_key, to_route_key, count(*) AS connections,
       count(*) FILTER (is_missed) AS missed,
       count(*) FILTER (is_missed AND feeder_secs >= 300) AS feeder_late,
       count(*) FILTER (is_missed AND onward_secs <= -60) AS left_early
FROM connected GROUP BY 1, 2, 3
