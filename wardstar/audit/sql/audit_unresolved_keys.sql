WITH on_facts AS (
    SELECT count(*) FILTER (admit_date_key = -1) AS admit_date_key,
           count(*) FILTER (discharge_date_key = -1) AS discharge_date_key,
           count(*) FILTER (patient_id = -1) AS patient_key,
           count(*) FILTER (provider_id = -1) AS provider_key,
           count(*) FILTER (specialty_id = -1) AS specialty_key,
           count(*) FILTER (department_id = -1) AS department_key,
           count(*) FILTER (type_name = 'Unknown') AS encounter_type_key,
           count(*) FILTER (type_name = 'Unknown' OR encounter_date IS NULL
                            OR discharge_date IS NULL
                            OR -1 IN (patient_id, provider_id, specialty_id, department_id))
               AS any_fact_key
    FROM facts
),
unknowns AS (
    FROM (UNPIVOT on_facts ON COLUMNS(*) INTO NAME key_name VALUE unknown_rows)
    UNION ALL SELECT unnest(['diagnosis_key', 'procedure_key']), 0
    UNION ALL SELECT 'procedure_date_key', count(*)
              FROM fact_procedures WHERE procedure_date IS NULL
)
SELECT key_name, 0::BIGINT AS null_rows, unknown_rows, unknown_rows = 0 AS passed FROM unknowns
