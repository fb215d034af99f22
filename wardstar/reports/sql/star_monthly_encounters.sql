SELECT * EXCLUDE (model) FROM volume_report WHERE model = 'star'
ORDER BY month, specialty_name, encounter_type
