SELECT * EXCLUDE (model, place) FROM pair_report WHERE model = 'star' AND place <= 20 ORDER BY place
