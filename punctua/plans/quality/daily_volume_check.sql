WITH loaded AS (
    SELECT calendar_date, day_type, count(*) AS n
    FROM facts WHERE calendar_date IS NOT NULL GROUP BY 1, 2
), days AS (
    SELECT DISTINCT d.calendar_date, d.day_type, coalesce(l.n, 0) AS fact_rows
    FROM dim_date d LEFT JOIN loaded l
        ON l.calendar_date = d.calendar_date AND l.day_type IS NOT DISTINCT FROM d.day_type
    WHERE d.calendar_date BETWEEN (SELECT min(calendar_date) FROM loaded)
                              AND (SELECT max(calendar_date) FROM loaded)
)
SELECT d.calendar_date, d.day_type, fact_rows, count(p.n) AS peers, median(p.n) AS usual_rows,
       fact_rows / usual_rows AS volume_ratio,
       CASE WHEN fact_rows = 0 THEN 'low' WHEN peers < 3 THEN 'too_few_peers'
            WHEN volume_ratio < 0.5 THEN 'low' WHEN volume_ratio > 1.5 THEN 'high'
            ELSE 'normal' END AS verdict
FROM days d LEFT JOIN loaded p
    ON p.day_type IS NOT DISTINCT FROM d.day_type
    AND abs(p.calendar_date - d.calendar_date) BETWEEN 1 AND 28
GROUP BY 1, 2, 3
