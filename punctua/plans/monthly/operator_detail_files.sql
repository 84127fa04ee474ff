SELECT user_report_label,
       '202007_Operator_Detail_' || left(lower(regexp_extract(user_report_label, '[A-Za-z]+')), 20)
           || '_' || left(sha256(user_report_label), 24) || '.csv' AS export_name,
       count(*) AS departures, count(*) FILTER (is_on_time) AS on_time,
       count(*) FILTER (is_early) AS early, count(*) FILTER (is_late) AS late
FROM operator_departures WHERE month_stamp = '202007' AND user_report_label IS NOT NULL GROUP BY 1
