WITH split AS (
    SELECT *, [
        nullif(nullif(regexp_replace(x, '(?s)^"(.*)"$', '\1'), ''), 'NA')
        FOR x IN string_split(raw_text, ',')
    ] AS f
    FROM adherence_export_lines
), judged AS (
    SELECT file_name, line_no, CASE
        WHEN coalesce(raw_text, '') = '' THEN 'blank'
        WHEN f[1] = 'adherence_key' THEN 'header'
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN len([
            x FOR x IN f IF x IS NOT NULL
            AND (NOT regexp_full_match(x, '-?[0-9]+') OR try_cast(x AS BIGINT) IS NULL)
        ]) > 0 OR (f[6] IS NOT NULL AND try_cast(f[6] AS INT) IS NULL) THEN 'bad_number'
        WHEN f[1] IS NULL THEN 'no_key'
        ELSE 'ok' END AS outcome,
        if(outcome = 'ok', f, NULL) AS accepted
    FROM split
)
SELECT file_name, line_no, outcome, accepted[1]::BIGINT AS adherence_key,
       accepted[2]::BIGINT AS date_key, accepted[3]::BIGINT AS pattern_key,
       accepted[4]::BIGINT AS user_key, accepted[5]::BIGINT AS route_key,
       accepted[6]::INT AS depart_time_variance_secs
FROM judged
