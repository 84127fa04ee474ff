SELECT d.route_farebox_id, d.calendar_date, d.departures, d.late,
       coalesce(sum(b.departures), 0)::BIGINT AS base_departures,
       coalesce(sum(b.late), 0)::BIGINT AS base_late,
       (d.late * base_departures - d.departures * base_late)
           / sqrt(nullif(d.departures::HUGEINT * base_late * (base_departures - base_late), 0))
           AS z_score
FROM route_days d
LEFT JOIN route_days b ON b.route_farebox_id IS NOT DISTINCT FROM d.route_farebox_id
    AND b.calendar_date BETWEEN d.calendar_date - 28 AND d.calendar_date - 1
GROUP BY 1, 2, 3, 4
