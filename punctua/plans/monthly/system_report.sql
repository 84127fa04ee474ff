SELECT m.month_stamp, unmatched, count(v) AS departures,
       count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (is_early) AS early,
       count(*) FILTER (is_late) AS late,
       round_even(on_time / nullif(departures, 0) / 0.01, 0)::INT || '%' AS on_time_pct,
       round_even(early / nullif(departures, 0) / 0.01, 0)::INT || '%' AS early_pct,
       round_even(late / nullif(departures, 0) / 0.01, 0)::INT || '%' AS late_pct
FROM (
    SELECT range::VARCHAR AS month_stamp, unnest(['keep', 'drop']) AS unmatched
    FROM range(202001, 202013)
) m
LEFT JOIN route_departures d ON d.month_stamp = m.month_stamp AND (known OR unmatched = 'keep')
GROUP BY 1, 2
