WITH applied AS (
    SELECT * FROM adherence_corrections WHERE change_type IN ('U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY adherence_key ORDER BY corrected_at DESC, correction_key DESC
    ) = 1
), versions AS (
    SELECT false AS corrected, month_stamp, pattern_key, user_key, v FROM facts
    UNION ALL
    SELECT true, month_stamp, pattern_key, if(change_type = 'U', c.user_key, f.user_key),
           if(change_type = 'U', c.depart_time_variance_secs, v)
    FROM facts f LEFT JOIN applied c USING (adherence_key) WHERE change_type IS DISTINCT FROM 'D'
)
SELECT user_report_label, logon_id, count(*) FILTER (NOT corrected) AS departures,
       count(*) FILTER (NOT corrected AND v > -60 AND v < 300) AS on_time,
       count(*) FILTER (corrected) AS corrected_departures,
       count(*) FILTER (corrected AND v > -60 AND v < 300) AS corrected_on_time,
       departures >= 675 AND 200 * on_time >= 179 * departures AS in_club,
       corrected_departures >= 675 AND 200 * corrected_on_time >= 179 * corrected_departures
           AS corrected_in_club
FROM versions f
JOIN dim_pattern p ON f.pattern_key IS NOT DISTINCT FROM p.pattern_key
LEFT JOIN dim_user u ON f.user_key IS NOT DISTINCT FROM u.user_key
WHERE month_stamp = '202007' AND deadhead_ind = 0 AND v IS NOT NULL
GROUP BY 1, 2
