WITH RECURSIVE staff AS (SELECT * FROM dim_user WHERE user_key IS NOT NULL), links AS (
    SELECT a.user_key AS a, b.user_key AS b FROM staff a JOIN staff b USING (logon_id)
    WHERE logon_id <> ''
    UNION
    SELECT a.user_key, b.user_key FROM staff a JOIN staff b USING (user_report_label)
    WHERE user_report_label <> ''
), reach AS (
    SELECT user_key, user_key AS other FROM staff
    UNION
    SELECT user_key, b FROM reach JOIN links ON other = a
)
SELECT user_key, min(other) AS group_key, count(*) AS group_size,
       coalesce(sum(n), 0)::BIGINT AS group_facts
FROM reach LEFT JOIN (SELECT user_key AS other, count(*) AS n FROM facts GROUP BY 1) USING (other)
GROUP BY 1
