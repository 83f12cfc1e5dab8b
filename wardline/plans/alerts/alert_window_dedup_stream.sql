SELECT * FROM {{alert_window_dedup}}
