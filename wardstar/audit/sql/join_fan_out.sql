WITH joined (join_path, joined_rows, allowed) AS (
    SELECT 'encounters', count(*), sum(revenue) FROM facts
    UNION ALL
    SELECT 'with_diagnoses', count(*), sum(revenue)
    FROM facts JOIN encounter_diagnoses USING (encounter_id)
    UNION ALL
    SELECT 'with_procedures', count(*), sum(revenue)
    FROM facts JOIN encounter_procedures USING (encounter_id)
    UNION ALL
    SELECT 'with_both', count(*), sum(revenue)
    FROM facts
    JOIN encounter_diagnoses USING (encounter_id) JOIN encounter_procedures USING (encounter_id)
)
SELECT join_path, joined_rows, coalesce(allowed, 0) AS summed_allowed,
       joined_rows / (SELECT nullif(count(*), 0) FROM facts) AS row_factor,
       summed_allowed::DOUBLE / (SELECT nullif(sum(revenue), 0) FROM facts) AS revenue_factor
FROM joined
