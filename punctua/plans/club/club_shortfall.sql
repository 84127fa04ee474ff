SELECT user_report_label, logon_id, departures, on_time,
       list_min([
           extra FOR extra IN range(10 * departures + 676)
           IF departures + extra >= 675 AND 200 * (on_time + extra) >= 179 * (departures + extra)
       ]) AS extra_needed,
       list_min([
           flips FOR flips IN range(departures + 1)
           IF departures >= 675 AND 200 * (on_time + flips) >= 179 * departures
       ]) AS flips_needed
FROM operator_months WHERE month_stamp = '202007' AND NOT in_club
