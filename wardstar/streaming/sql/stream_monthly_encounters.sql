SELECT * EXCLUDE (model) FROM volume_report WHERE model = 'source'
