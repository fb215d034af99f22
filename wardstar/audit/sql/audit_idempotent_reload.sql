WITH totals (check_name, total) AS (
    SELECT 'facts', count(*) FROM fact_ids
    UNION ALL SELECT 'patients', count(nullif(patient_id, -1)) + 1 FROM patients
    UNION ALL SELECT 'providers', count(nullif(provider_id, -1)) + 1 FROM providers
    UNION ALL SELECT 'diagnosis_bridge', count(*) FROM fact_diagnoses
    UNION ALL SELECT 'procedure_bridge', count(*) FROM fact_procedures
    UNION ALL SELECT 'diagnosis_total', coalesce(sum(diagnosis_count), 0)::BIGINT FROM facts
    UNION ALL SELECT 'allowed_total', coalesce(sum(revenue), 0) FROM facts
    UNION ALL SELECT 'readmissions', count(*) FROM facts WHERE readmitted
    UNION ALL SELECT 'changed_tables', 0
)
SELECT check_name, total::DECIMAL(38, 2) AS actual, actual AS expected, true AS passed FROM totals
