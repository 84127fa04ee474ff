WITH flags AS (SELECT pattern_key, list(deadhead_ind) AS flags FROM dim_pattern GROUP BY 1)
SELECT month_stamp, CASE
           WHEN flags IS NULL THEN 'unknown_pattern'
           WHEN list_count(flags) = 0 THEN 'no_flag'
           WHEN NOT list_contains(flags, 0) THEN 'deadhead'
           WHEN v IS NULL THEN 'unmeasured'
           WHEN v <= -60 THEN 'early'
           WHEN v >= 300 THEN 'late'
           ELSE 'on_time' END AS outcome,
       count(*) AS fact_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY month_stamp) AS month_share
FROM facts f LEFT JOIN flags p ON f.pattern_key IS NOT DISTINCT FROM p.pattern_key
GROUP BY 1, 2
