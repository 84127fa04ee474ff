SELECT *, on_time / departures AS on_time_share FROM route_days
