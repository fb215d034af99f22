SELECT count(*) FILTER (model = 'source') AS source_groups,
       count(*) FILTER (model = 'star') AS payable_groups,
       (SELECT count(*) FROM (SELECT DISTINCT month, specialty_id FROM facts)) AS all_groups,
       payable_groups = source_groups AS passed
FROM revenue_report
