WITH applied AS (
    SELECT * FROM adherence_corrections WHERE change_type IN ('U', 'D')
    QUALIFY row_number() OVER (
        PARTITION BY adherence_key ORDER BY corrected_at DESC, correction_key DESC
    ) = 1
)
SELECT adherence_key, date_key, pattern_key,
       if(change_type = 'U', c.user_key, f.user_key) AS user_key, route_key,
       if(change_type = 'U', c.depart_time_variance_secs, v) AS depart_time_variance_secs,
       correction_key
FROM facts f LEFT JOIN applied c USING (adherence_key)
WHERE change_type IS DISTINCT FROM 'D'
