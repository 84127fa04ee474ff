WITH days AS (
    SELECT vehicle_key, calendar_date, count(*) AS n, count(*) - count(v) AS missing,
           missing > n / 2 AS silent
    FROM facts WHERE vehicle_key IS NOT NULL AND calendar_date IS NOT NULL GROUP BY 1, 2
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_key ORDER BY calendar_date)
        - row_number() OVER (PARTITION BY vehicle_key, silent ORDER BY calendar_date) AS island
    FROM days
), longest AS (
    SELECT vehicle_key, count(*) AS run_days, min(calendar_date) AS run_start
    FROM islands WHERE silent GROUP BY vehicle_key, island
    QUALIFY row_number() OVER (PARTITION BY vehicle_key ORDER BY run_days DESC, run_start) = 1
)
SELECT vehicle_key, sum(n)::BIGINT AS fact_rows, sum(missing)::BIGINT AS unmeasured_rows,
       count(*)::INT AS working_days, count(*) FILTER (silent)::INT AS silent_days,
       coalesce(max(run_days), 0)::INT AS longest_silent_run, max(run_start) AS run_start
FROM days LEFT JOIN longest USING (vehicle_key) GROUP BY 1
