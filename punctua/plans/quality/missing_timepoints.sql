WITH seen AS (
    SELECT DISTINCT pattern_key, trip_key, stop_sequence, timepoint_key FROM facts
    WHERE trip_key IS NOT NULL AND stop_sequence IS NOT NULL
        AND pattern_key IN (SELECT pattern_key FROM dim_pattern WHERE deadhead_ind = 0)
), trips AS (
    SELECT pattern_key, trip_key, min(stop_sequence) AS lowest, max(stop_sequence) AS highest,
           count(*) OVER (PARTITION BY pattern_key) AS pattern_trips
    FROM seen GROUP BY 1, 2
), stops AS (
    SELECT pattern_key, stop_sequence, count(DISTINCT trip_key) AS stop_trips
    FROM seen GROUP BY 1, 2
), usual AS (
    SELECT pattern_key, stop_sequence, timepoint_key FROM seen
    WHERE timepoint_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY pattern_key, stop_sequence ORDER BY count(*) DESC, timepoint_key
    ) = 1
)
SELECT pattern_key, trip_key, stop_sequence, timepoint_key,
       CASE WHEN stop_sequence < lowest THEN 'start' WHEN stop_sequence > highest THEN 'end'
            ELSE 'middle' END AS gap_place,
       count(*) OVER (PARTITION BY pattern_key, trip_key) AS trip_missing
FROM trips JOIN stops USING (pattern_key)
ANTI JOIN seen USING (pattern_key, trip_key, stop_sequence)
LEFT JOIN usual USING (pattern_key, stop_sequence)
WHERE 2 * stop_trips > pattern_trips
