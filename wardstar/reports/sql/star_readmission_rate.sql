SELECT * EXCLUDE (model) FROM readmission_report WHERE model = 'star'
ORDER BY readmission_rate_pct DESC
