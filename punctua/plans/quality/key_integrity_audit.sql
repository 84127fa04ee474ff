WITH fact_keys AS (
    SELECT unnest(['dim_date', 'dim_pattern', 'dim_user', 'dim_route']) AS dimension,
           unnest([date_key, pattern_key, user_key, route_key]) AS key
    FROM fact_timepoint_adherence
), dimension_keys AS (
    SELECT dimension, key, count(*) AS matches FROM (
        SELECT 'dim_date' AS dimension, date_key AS key FROM dim_date
        UNION ALL SELECT 'dim_pattern', pattern_key FROM dim_pattern
        UNION ALL SELECT 'dim_user', user_key FROM dim_user
        UNION ALL SELECT 'dim_route', route_key FROM dim_route
    ) GROUP BY 1, 2
), paired AS (
    SELECT coalesce(f.dimension, d.dimension) AS dimension, f.dimension IS NOT NULL AS is_fact,
           f.key, matches
    FROM fact_keys f
    FULL JOIN dimension_keys d ON f.dimension = d.dimension AND f.key IS NOT DISTINCT FROM d.key
)
SELECT dimension, count(*) FILTER (is_fact AND key IS NULL) AS null_key_facts,
       count(*) FILTER (is_fact AND matches IS NULL) AS unmatched_facts,
       count(*) FILTER (is_fact AND matches > 1) AS multiplied_facts,
       coalesce(sum(coalesce(matches, 1)) FILTER (is_fact), 0)::BIGINT AS joined_rows,
       (SELECT count(*) FROM dimension_keys k WHERE k.dimension = names.dimension AND k.matches > 1)
           AS repeated_keys,
       count(*) FILTER (NOT is_fact) AS unused_keys
FROM (SELECT unnest(['dim_date', 'dim_pattern', 'dim_user', 'dim_route']) AS dimension) names
LEFT JOIN paired USING (dimension) GROUP BY names.dimension
