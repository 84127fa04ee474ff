WITH RECURSIVE troubled AS (
    SELECT timepoint_key, count(*) AS departures, count(*) FILTER (is_late) AS late
    FROM departure_rows WHERE timepoint_key IS NOT NULL
    GROUP BY 1 HAVING departures >= 20 AND 10 * late >= departures
), calls AS (
    SELECT DISTINCT trip_key, stop_sequence::BIGINT AS place, timepoint_key
    FROM departure_rows JOIN troubled USING (timepoint_key)
), links AS (
    SELECT DISTINCT a.timepoint_key AS a, b.timepoint_key AS b
    FROM calls a JOIN calls b USING (trip_key) WHERE abs(a.place - b.place) = 1
), reach AS (
    SELECT timepoint_key, timepoint_key AS other FROM troubled
    UNION
    SELECT timepoint_key, b FROM reach JOIN links ON other = a
)
SELECT t.timepoint_key, t.departures, t.late, min(other) AS corridor_key,
       count(*) AS corridor_size, sum(o.late)::BIGINT AS corridor_late
FROM troubled t JOIN reach USING (timepoint_key) JOIN troubled o ON o.timepoint_key = other
GROUP BY 1, 2, 3
