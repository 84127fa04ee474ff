SELECT month_stamp, min_departures, min_share_permille,
       count(*) FILTER (departures >= min_departures) AS candidates,
       count(*) FILTER (departures >= min_departures AND margin >= 0) AS members,
       count(*) FILTER (departures >= min_departures AND margin > 0) AS strict_members
FROM (
    SELECT *, unnest([850, 895, 900, 950]) AS min_share_permille,
           1000 * on_time - min_share_permille * departures AS margin
    FROM (SELECT *, unnest([300, 450, 675, 900]) AS min_departures FROM operator_months)
)
GROUP BY 1, 2, 3
