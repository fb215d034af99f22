SELECT 'dim_date' AS table_name, NULL::BIGINT AS source_rows, 1827::BIGINT AS row_count
UNION ALL SELECT 'dim_encounter_type', NULL, 4
UNION ALL SELECT 'dim_patient', count(*), count(nullif(patient_id, -1)) + 1 FROM patients
UNION ALL SELECT 'dim_provider', count(*), count(nullif(provider_id, -1)) + 1 FROM providers
UNION ALL SELECT 'dim_specialty', count(*), count(nullif(specialty_id, -1)) + 1 FROM specialties
UNION ALL SELECT 'dim_department', count(*), count(nullif(department_id, -1)) + 1 FROM departments
UNION ALL SELECT 'dim_diagnosis', count(*), count(nullif(diagnosis_id, -1)) + 1 FROM diagnosis_codes
UNION ALL SELECT 'dim_procedure', count(*), count(nullif(procedure_id, -1)) + 1 FROM procedure_codes
UNION ALL SELECT 'fact_encounters', count(*), (SELECT count(*) FROM fact_ids) FROM encounters
UNION ALL SELECT 'bridge_encounter_diagnoses', count(*), (SELECT count(*) FROM fact_diagnoses)
          FROM encounter_diagnoses
UNION ALL SELECT 'bridge_encounter_procedures', count(*), (SELECT count(*) FROM fact_procedures)
          FROM encounter_procedures
