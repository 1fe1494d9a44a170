SELECT * EXCLUDE (kind) FROM daily_report_rows WHERE kind IN ('Amazon', 'Non-Amazon')
