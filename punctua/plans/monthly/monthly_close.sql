WITH files AS (
    SELECT 'club' AS report, count(*) AS data_rows, coalesce(sum(departures), 0) AS departures
    FROM operator_months WHERE month_stamp = '202007' AND in_club
    UNION ALL
    SELECT 'routes', count(DISTINCT [route_farebox_id]) + 1, count(*)
    FROM route_departures WHERE month_stamp = '202007'
    UNION ALL
    SELECT 'detail', count(*), count(*) FROM operator_departures
    WHERE month_stamp = '202007' AND user_report_label = 'Quorvane, Ilzabet'
)
SELECT report, '202007' AS month_stamp, data_rows, departures::BIGINT AS departures,
       (SELECT count(DISTINCT calendar_date) = 31 FROM facts WHERE facts.month_stamp = '202007')
           AS month_complete
FROM files
