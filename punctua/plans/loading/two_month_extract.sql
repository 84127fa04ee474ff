SELECT * EXCLUDE (day_type, month_stamp, v) FROM facts WHERE month_stamp IN ('202006', '202007')
