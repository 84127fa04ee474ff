SELECT calendar_date, count(adherence_key) AS fact_rows, greatest(fact_rows, 1) AS padded_rows
FROM dim_date LEFT JOIN fact_timepoint_adherence USING (date_key)
WHERE calendar_date BETWEEN DATE '2020-06-01' AND DATE '2020-07-31' GROUP BY 1
