SELECT specialty_id, count(*) AS index_stays, count(*) FILTER (readmitted) AS readmissions_30d,
       count(*) FILTER (next_start <= discharge_date + INTERVAL 45 DAYS) AS readmissions_45d,
       readmissions_45d - readmissions_30d AS newly_flagged,
       ((20000 * readmissions_45d + index_stays) // (2 * index_stays) * 0.01)::DECIMAL(5, 2)
           AS rate_45d_pct
FROM facts WHERE is_index GROUP BY specialty_id
