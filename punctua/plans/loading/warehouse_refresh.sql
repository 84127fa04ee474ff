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
), judged AS (
    SELECT strftime(calendar_date, '%Y%m') AS month_stamp, a.loaded_at, change_type,
           if(change_type = 'U', c.depart_time_variance_secs, v) AS secs,
           CASE WHEN row_number() OVER (
               PARTITION BY adherence_key ORDER BY a.loaded_at DESC NULLS LAST, v DESC NULLS LAST,
                   a.user_key DESC NULLS LAST, pattern_key DESC NULLS LAST,
                   date_key DESC NULLS LAST, route_key DESC NULLS LAST
           ) > 1 THEN 'superseded' WHEN change_type = 'D' THEN 'deleted' ELSE 'kept' END AS fate,
           (
               SELECT count(*) FROM dim_pattern p
               WHERE deadhead_ind = 0 AND p.pattern_key IS NOT DISTINCT FROM a.pattern_key
           ) AS serving
    FROM arrived a LEFT JOIN applied c USING (adherence_key) LEFT JOIN dim_date USING (date_key)
)
SELECT month_stamp, count(*) AS received, count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'deleted') AS deleted, count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND loaded_at IS NULL) AS from_exports,
       count(*) FILTER (fate = 'kept' AND change_type = 'U') AS updated,
       sum(if(fate = 'kept' AND secs IS NOT NULL, serving, 0))::BIGINT AS departures,
       sum(if(fate = 'kept' AND secs > -60 AND secs < 300, serving, 0))::BIGINT AS on_time
FROM judged GROUP BY 1
