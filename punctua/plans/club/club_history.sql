SELECT month_stamp, user_report_label, logon_id,
       if(month_stamp IN ('202006', '202007'), 300, 675) AS min_departures, departures, on_time,
       round_even(on_time / departures / 0.01, 0)::INT || '%' AS on_time_pct
FROM operator_months WHERE departures >= min_departures AND 200 * on_time >= 179 * departures
