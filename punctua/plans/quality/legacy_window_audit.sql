WITH runs AS (
    SELECT run_date, unnest(['offset_30', 'offset_59']) AS rule_name,
           unnest([30, 59]) AS start_offset, unnest([0, 31]) AS end_offset
    FROM (SELECT DISTINCT calendar_date AS run_date FROM dim_date)
    WHERE year(run_date) IN (2020, 2021)
), windows AS (
    SELECT run_date, rule_name, date_trunc('month', run_date - 60)::DATE AS prior_start,
           date_trunc('month', run_date - start_offset)::DATE AS report_start,
           date_trunc('month', run_date - end_offset)::DATE AS report_end
    FROM runs
), days AS (SELECT calendar_date AS day, count(*) AS n FROM facts GROUP BY 1)
SELECT *, strftime(report_start, '%Y%m') AS month_stamp,
       date_diff('month', report_start, report_end)::INT AS report_months,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM days
        WHERE day >= report_start AND day < report_end) AS report_facts,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM days
        WHERE day >= prior_start AND day < report_start) AS prior_facts
FROM windows
