SELECT calendar_date, count(*) AS fact_rows, count(*) FILTER (lag <= 1) AS within_1_day,
       count(*) FILTER (lag <= 7) AS within_7_days, max(lag) AS max_lag_days,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS settled_after_days
FROM (SELECT calendar_date, (loaded_at::DATE - calendar_date)::INT AS lag FROM facts)
WHERE calendar_date IS NOT NULL GROUP BY 1
