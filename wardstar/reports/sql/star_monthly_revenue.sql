SELECT * EXCLUDE (model) FROM revenue_report WHERE model = 'star' ORDER BY total_allowed DESC
