WITH fields AS (
    SELECT [
        nullif(nullif(regexp_replace(x, '(?s)^"(.*)"$', '\1'), ''), 'NA')
        FOR x IN string_split(raw_text, ',')
    ] AS f
    FROM adherence_export_lines
), arrived AS (
    SELECT adherence_key, date_key, pattern_key, user_key, route_key, v, loaded_at FROM facts
    UNION ALL
    SELECT try_cast(f[1] AS BIGINT), try_cast(f[2] AS BIGINT), try_cast(f[3] AS BIGINT),
           try_cast(f[4] AS BIGINT), try_cast(f[5] AS BIGINT), try_cast(f[6] AS INT), NULL
    FROM fields
    WHERE len(f) = 6 AND f[1] IS NOT NULL AND (f[6] IS NULL OR try_cast(f[6] AS INT) IS NOT NULL)
        AND len([
            x FOR x IN f IF x IS NOT NULL
            AND (NOT regexp_full_match(x, '-?[0-9]+') OR try_cast(x AS BIGINT) IS NULL)
        ]) = 0
), applied AS (
    SELECT * FROM adherence_corrections WHERE change_type IN ('U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY adherence_key ORDER BY corrected_at DESC, correction_key DESC
    ) = 1
), newest AS (
    SELECT * FROM arrived
    QUALIFY row_number() OVER (
        PARTITION BY adherence_key ORDER BY loaded_at DESC NULLS LAST, v DESC NULLS LAST,
            user_key DESC NULLS LAST, pattern_key DESC NULLS LAST, date_key DESC NULLS LAST,
            route_key DESC NULLS LAST
    ) = 1
), corrected AS (
    SELECT route_key, if(change_type = 'U', c.user_key, n.user_key) AS operator_key,
           if(change_type = 'U', c.depart_time_variance_secs, v) AS secs,
           (secs > -60 AND secs < 300)::INT AS punctual
    FROM newest n LEFT JOIN applied c USING (adherence_key) JOIN dim_date USING (date_key)
    JOIN dim_pattern p ON p.pattern_key IS NOT DISTINCT FROM n.pattern_key
    WHERE change_type IS DISTINCT FROM 'D' AND deadhead_ind = 0 AND secs IS NOT NULL
      AND strftime(calendar_date, '%Y%m') = '202007'
)
SELECT 'club' AS report, user_report_label AS subject, logon_id, count(*) AS departures,
       round_even(sum(punctual) / count(*) / 0.01, 0)::INT || '%' AS on_time_pct,
       NULL::VARCHAR AS early_pct, NULL::VARCHAR AS late_pct
FROM corrected LEFT JOIN dim_user ON operator_key IS NOT DISTINCT FROM user_key
GROUP BY 2, 3 HAVING count(*) >= 675 AND 200 * sum(punctual) >= 179 * count(*)
UNION ALL
SELECT 'routes', if(grouping(route_farebox_id) = 1, 'TOTAL', route_farebox_id::VARCHAR), NULL, NULL,
       round_even(sum(punctual) / count(*) / 0.01, 0)::INT || '%',
       round_even(sum((secs <= -60)::INT) / count(*) / 0.01, 0)::INT || '%',
       round_even(sum((secs >= 300)::INT) / count(*) / 0.01, 0)::INT || '%'
FROM corrected c LEFT JOIN dim_route r ON c.route_key IS NOT DISTINCT FROM r.route_key
GROUP BY ROLLUP (route_farebox_id)
