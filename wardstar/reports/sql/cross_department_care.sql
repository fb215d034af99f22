WITH groups AS (
    SELECT department_id AS care_department_id, home_department_id, count(*) AS encounter_count,
           sum(count(*)) OVER (PARTITION BY department_id)::BIGINT AS all_care
    FROM facts GROUP BY department_id, home_department_id
)
SELECT * EXCLUDE (all_care),
       nullif(care_department_id, -1) <> nullif(home_department_id, -1) AS is_away,
       ((20000 * encounter_count + all_care) // (2 * all_care) * 0.01)::DECIMAL(5, 2)
           AS share_of_care_pct
FROM groups
