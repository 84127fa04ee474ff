SELECT pattern_key, timepoint_key, count(*) AS departures, count(*) FILTER (is_on_time) AS on_time,
       shift::INT AS best_shift_secs,
       count(*) FILTER (v - shift > -60 AND v - shift < 300) AS best_on_time
FROM (SELECT *, unnest(range(-600, 601, 60)) AS shift FROM departure_rows)
WHERE timepoint_key IS NOT NULL
GROUP BY pattern_key, timepoint_key, shift
QUALIFY row_number() OVER (
    PARTITION BY pattern_key, timepoint_key ORDER BY best_on_time DESC, abs(shift), shift
) = 1
