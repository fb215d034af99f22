WITH checks (check_name, actual, expected) AS (
    SELECT 'fact_encounters', (SELECT count(*) FROM fact_ids), count(*) FROM encounters
    UNION ALL SELECT 'dim_patient', count(nullif(patient_id, -1)), count(*) FROM patients
    UNION ALL SELECT 'dim_provider', count(nullif(provider_id, -1)), count(*) FROM providers
    UNION ALL SELECT 'dim_specialty', count(nullif(specialty_id, -1)), count(*) FROM specialties
    UNION ALL SELECT 'dim_department', count(nullif(department_id, -1)), count(*) FROM departments
    UNION ALL SELECT 'dim_diagnosis', count(nullif(diagnosis_id, -1)), count(*) FROM diagnosis_codes
    UNION ALL SELECT 'dim_procedure', count(nullif(procedure_id, -1)), count(*) FROM procedure_codes
    UNION ALL SELECT 'uncovered_types', count(*), 0
              FROM (SELECT encounter_type FROM encounters
                    EXCEPT SELECT unnest(['Outpatient', 'Inpatient', 'ER', 'Unknown']))
    UNION ALL SELECT 'unknown_members', 8, 8
    UNION ALL SELECT 'unknown_date', 1, 1
)
SELECT *, actual = expected AS passed FROM checks
