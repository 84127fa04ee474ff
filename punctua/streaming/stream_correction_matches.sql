SELECT correction_key, adherence_key, change_type, corrected_at, loaded_at,
       v AS old_variance_secs, c.depart_time_variance_secs AS new_variance_secs
FROM (SELECT DISTINCT ON (correction_key) * FROM adherence_corrections) c
JOIN facts USING (adherence_key)
WHERE change_type IN ('U', 'D')
  AND corrected_at BETWEEN loaded_at - INTERVAL 1 DAY AND loaded_at + INTERVAL 30 DAYS
