WITH RECURSIVE members AS (
    SELECT [user_report_label, logon_id] AS person, strptime(month_stamp, '%Y%m') AS month
    FROM operator_months WHERE in_club
), streaks AS (
    SELECT person, month AS first_month, month, 1 AS months FROM members
    UNION ALL
    SELECT s.person, first_month, m.month, months + 1
    FROM streaks s
    JOIN members m ON m.person IS NOT DISTINCT FROM s.person
        AND m.month = s.month + INTERVAL 1 MONTH
)
SELECT person[1] AS user_report_label, person[2] AS logon_id,
       count(DISTINCT month)::INT AS member_months, strftime(max(month), '%Y%m') AS last_month,
       max(months) AS longest_streak,
       strftime(first(first_month ORDER BY months DESC, first_month), '%Y%m') AS streak_start
FROM streaks GROUP BY person
