SELECT user_report_label, logon_id,
       (row_number() OVER (person ORDER BY sha256('202007:' || adherence_key)))::INT AS draw_no,
       adherence_key, count(*) OVER person AS candidates
FROM (
    SELECT DISTINCT user_report_label, logon_id, adherence_key
    FROM operator_departures WHERE month_stamp = '202007'
)
WINDOW person AS (PARTITION BY user_report_label, logon_id)
QUALIFY draw_no <= 20
