SELECT strftime(day, '%Y%m') AS month_stamp, count(*)::INT AS expected_days,
       count(calendar_date)::INT AS observed_days, expected_days = observed_days AS complete,
       coalesce(string_agg(day::VARCHAR, ',' ORDER BY day) FILTER (calendar_date IS NULL), '')
           AS missing_days
FROM (SELECT DATE '2020-01-01' + range::INT AS day FROM range(366))
LEFT JOIN (SELECT DISTINCT calendar_date FROM facts) ON day = calendar_date
GROUP BY 1
