WITH stints AS (
    SELECT user_key, vehicle_key, trip_key, min(scheduled_at) AS began, max(scheduled_at) AS ended
    FROM facts
    WHERE vehicle_key IS NOT NULL AND trip_key IS NOT NULL AND scheduled_at IS NOT NULL
      AND user_key IN (SELECT user_key FROM dim_user)
    GROUP BY 1, 2, 3
)
SELECT user_key, a.vehicle_key AS vehicle_a, a.trip_key AS trip_a,
       b.vehicle_key AS vehicle_b, b.trip_key AS trip_b,
       greatest(a.began, b.began) AS overlap_start, least(a.ended, b.ended) AS overlap_end
FROM stints a JOIN stints b USING (user_key)
WHERE a.vehicle_key < b.vehicle_key AND overlap_start < overlap_end
