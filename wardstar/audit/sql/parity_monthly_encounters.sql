SELECT * EXCLUDE (model),
       count(*) FILTER (model = 'source') AS source_rows,
       count(*) FILTER (model = 'star') AS star_rows
FROM volume_report GROUP BY ALL HAVING source_rows <> star_rows
