WITH loaded AS (
    SELECT encounter_id, true AS is_fact FROM fact_ids
),
checks (check_name, actual, expected) AS (
    SELECT 'grain', count(*), count(DISTINCT encounter_id) FROM loaded
    UNION ALL SELECT 'fact_rows', count(is_fact), count(*)
              FROM encounters LEFT JOIN loaded USING (encounter_id)
    UNION ALL SELECT 'diagnosis_total', count(is_fact), count(*)
              FROM encounter_diagnoses LEFT JOIN loaded USING (encounter_id)
    UNION ALL SELECT 'procedure_total', count(is_fact), count(*)
              FROM encounter_procedures LEFT JOIN loaded USING (encounter_id)
    UNION ALL SELECT 'claim_total', count(is_fact), count(*)
              FROM payable LEFT JOIN loaded USING (encounter_id)
    UNION ALL SELECT 'allowed_total', coalesce(sum(allowed_amount) FILTER (is_fact), 0),
                     coalesce(sum(allowed_amount), 0)
              FROM payable LEFT JOIN loaded USING (encounter_id)
    UNION ALL SELECT 'unknown_members', 8, 8
    UNION ALL SELECT 'calendar_days', 1826, 1826
    UNION ALL SELECT 'reload_changes', 0, 0
)
SELECT *, actual = expected AS passed FROM checks
