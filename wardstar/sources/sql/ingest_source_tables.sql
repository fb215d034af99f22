WITH faults (table_name, row_id, repeated_value, bad_reference, too_long) AS (
    SELECT 'specialties', specialty_id, false, false,
           length(specialty_name) > 100 OR length(specialty_code) > 10
    FROM specialties
    UNION ALL
    SELECT 'departments', department_id, false, false, length(department_name) > 100
    FROM departments
    UNION ALL
    SELECT 'providers', provider_id, false,
           specialty_id IS NOT NULL AND specialty_id NOT IN (SELECT specialty_id FROM specialties)
           OR department_id IS NOT NULL
              AND department_id NOT IN (SELECT department_id FROM departments),
           length(first_name) > 100 OR length(last_name) > 100 OR length(credential) > 20
    FROM providers
    UNION ALL
    SELECT 'diagnosis_codes', diagnosis_id, false, false,
           length(icd10_code) > 10 OR length(icd10_description) > 200
    FROM diagnosis_codes
    UNION ALL
    SELECT 'procedure_codes', procedure_id, false, false,
           length(cpt_code) > 10 OR length(cpt_description) > 200
    FROM procedure_codes
    UNION ALL
    SELECT 'patients', patient_id, count(mrn) OVER (PARTITION BY mrn) > 1, false,
           length(first_name) > 100 OR length(last_name) > 100
           OR length(gender) > 1 OR length(mrn) > 20
    FROM patients
    UNION ALL
    SELECT 'encounters', encounter_id, false,
           patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
           OR provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers)
           OR department_id IS NOT NULL
              AND department_id NOT IN (SELECT department_id FROM departments),
           length(encounter_type) > 50
    FROM encounters
    UNION ALL
    SELECT 'encounter_diagnoses', encounter_diagnosis_id, false,
           encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters)
           OR diagnosis_id IS NOT NULL
              AND diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnosis_codes),
           false
    FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_procedures', encounter_procedure_id, false,
           encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters)
           OR procedure_id IS NOT NULL
              AND procedure_id NOT IN (SELECT procedure_id FROM procedure_codes),
           false
    FROM encounter_procedures
    UNION ALL
    SELECT 'billing', billing_id, false,
           encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters),
           length(claim_status) > 50
    FROM billing
),
keyed AS (
    SELECT *, row_id IS NULL OR repeated_value
              OR count(*) OVER (PARTITION BY table_name, row_id) > 1 AS bad_key
    FROM faults
)
SELECT table_name, count(bad_key) AS row_count,
       count(*) FILTER (bad_key) AS bad_key_rows,
       count(*) FILTER (bad_reference) AS bad_reference_rows,
       count(*) FILTER (too_long) AS too_long_rows,
       row_count - count(*) FILTER (bad_key OR bad_reference OR too_long) AS valid_rows
FROM unnest(['specialties', 'departments', 'providers', 'diagnosis_codes', 'procedure_codes',
             'patients', 'encounters', 'encounter_diagnoses', 'encounter_procedures', 'billing'])
    AS extracts (table_name)
LEFT JOIN keyed USING (table_name)
GROUP BY table_name
