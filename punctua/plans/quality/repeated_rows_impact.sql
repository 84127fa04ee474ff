WITH versions AS (
    SELECT *, v > -60 AND v < 300 AS is_on_time, row_number() OVER (
        PARTITION BY adherence_key
        ORDER BY loaded_at DESC, v DESC NULLS LAST, user_key DESC NULLS LAST,
                 pattern_key DESC NULLS LAST, date_key DESC NULLS LAST
    ) = 1 AS latest
    FROM facts
)
SELECT user_report_label, logon_id, count(*) AS departures, count(*) FILTER (is_on_time) AS on_time,
       count(*) FILTER (latest) AS latest_departures,
       count(*) FILTER (latest AND is_on_time) AS latest_on_time,
       departures >= 675 AND 200 * on_time >= 179 * departures AS in_club,
       latest_departures >= 675 AND 200 * latest_on_time >= 179 * latest_departures
           AS latest_in_club
FROM versions f
JOIN dim_pattern p ON f.pattern_key IS NOT DISTINCT FROM p.pattern_key
LEFT JOIN dim_user u ON f.user_key IS NOT DISTINCT FROM u.user_key
WHERE month_stamp = '202007' AND deadhead_ind = 0 AND v IS NOT NULL
GROUP BY 1, 2
