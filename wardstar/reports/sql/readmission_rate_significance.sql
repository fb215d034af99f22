WITH groups AS (
    SELECT specialty_id, count(*) AS index_stays, count(*) FILTER (readmitted) AS readmissions,
           (SELECT count(*) FILTER (readmitted) / count(*) FROM facts WHERE is_index) AS overall
    FROM facts WHERE is_index GROUP BY specialty_id
)
SELECT * EXCLUDE (overall), index_stays * overall AS expected_readmissions,
       (readmissions - expected_readmissions)
           / nullif(sqrt(expected_readmissions * (1 - overall)), 0) AS z_score,
       CASE WHEN z_score > 1.96 THEN 'above' WHEN z_score < -1.96 THEN 'below' ELSE 'noise' END
           AS verdict
FROM groups
