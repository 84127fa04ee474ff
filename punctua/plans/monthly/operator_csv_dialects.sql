WITH texts AS (SELECT *, [user_report_label, logon_id] AS fields FROM operator_months)
SELECT 'quoted' AS dialect, month_stamp,
       array_to_string([coalesce('"' || replace(x, '"', '""') || '"', 'NA') FOR x IN fields], ',')
           || ',' || departures || ',' || on_time AS csv_record
FROM texts
UNION ALL
SELECT 'minimal', month_stamp,
       array_to_string([
           CASE WHEN x = '' OR regexp_matches(x, '[,"\r\n]')
                THEN '"' || replace(x, '"', '""') || '"' ELSE coalesce(x, '') END
           FOR x IN fields
       ], ',') || ',' || departures || ',' || on_time
FROM texts
