WITH league AS (
    SELECT month_stamp, route_farebox_id, count(*) AS n, sum(is_on_time::INT) / n AS share,
           (rank() OVER (PARTITION BY month_stamp ORDER BY share DESC))::INT AS place
    FROM route_departures GROUP BY 1, 2
)
SELECT coalesce(a.route_farebox_id, b.route_farebox_id) AS route_farebox_id,
       coalesce(a.n, 0) AS prior_departures, a.share AS prior_on_time_share, a.place AS prior_place,
       coalesce(b.n, 0) AS departures, b.share AS on_time_share, b.place,
       b.share - a.share AS share_change
FROM (SELECT * FROM league WHERE month_stamp = '202006') a
FULL JOIN (SELECT * FROM league WHERE month_stamp = '202007') b
    ON a.route_farebox_id IS NOT DISTINCT FROM b.route_farebox_id
