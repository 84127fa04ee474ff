WITH trips AS (
    SELECT calendar_date, vehicle_key,
           date_trunc('second', min(scheduled_at)) AS starts,
           date_trunc('second', max(scheduled_at)) AS ends,
           bool_or(EXISTS (
               SELECT 1 FROM dim_pattern p
               WHERE p.deadhead_ind = 0 AND p.pattern_key IS NOT DISTINCT FROM f.pattern_key
           )) AS in_service
    FROM facts f
    WHERE calendar_date IS NOT NULL AND vehicle_key IS NOT NULL AND trip_key IS NOT NULL
      AND scheduled_at IS NOT NULL
    GROUP BY calendar_date, vehicle_key, trip_key
), slots AS (
    SELECT *, lead(moment) OVER (PARTITION BY calendar_date ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT calendar_date, unnest([starts, ends]) AS moment FROM trips)
), fleets AS (
    SELECT s.calendar_date, moment, date_diff('second', moment, next_moment) AS secs,
           count(DISTINCT vehicle_key) FILTER (in_service) AS serving,
           count(DISTINCT vehicle_key) AS running
    FROM slots s
    LEFT JOIN trips t ON t.calendar_date = s.calendar_date AND starts <= moment AND moment < ends
    GROUP BY 1, 2, 3
)
SELECT * FROM (
    SELECT calendar_date, count(DISTINCT vehicle_key) AS vehicles,
           count(*) FILTER (in_service) AS service_trips
    FROM trips GROUP BY 1
) JOIN (
    SELECT calendar_date, coalesce(sum(secs * serving), 0)::BIGINT AS service_secs,
           coalesce(sum(secs * (running - serving)), 0)::BIGINT AS other_secs,
           max(serving) AS peak_vehicles,
           first(moment ORDER BY serving DESC, moment) FILTER (serving > 0) AS peak_at
    FROM fleets GROUP BY 1
) USING (calendar_date)
