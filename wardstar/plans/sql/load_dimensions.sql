WITH listed (dimension, natural_key, code, label) AS (
    SELECT 'specialty', specialty_id::TEXT, specialty_code, specialty_name FROM specialties
    UNION ALL SELECT 'department', department_id, NULL, department_name FROM departments
    UNION ALL SELECT 'patient', patient_id, mrn, first_name || ' ' || last_name FROM patients
    UNION ALL SELECT 'provider', provider_id, credential, first_name || ' ' || last_name
              FROM providers
    UNION ALL SELECT 'diagnosis', diagnosis_id, icd10_code, icd10_description FROM diagnosis_codes
    UNION ALL SELECT 'procedure', procedure_id, cpt_code, cpt_description FROM procedure_codes
    UNION ALL SELECT 'encounter_type', name, NULL, name
              FROM (VALUES ('Outpatient'), ('Inpatient'), ('ER')) AS declared (name)
),
unknown_members (dimension, natural_key, code, label) AS (
    VALUES ('specialty', '-1', 'UNK', 'Unknown'),
           ('department', '-1', NULL, 'Unknown'),
           ('patient', '-1', 'UNKNOWN', 'Unknown Patient'),
           ('provider', '-1', 'UNK', 'Unknown Provider'),
           ('diagnosis', '-1', 'UNK', 'Unknown Diagnosis'),
           ('procedure', '-1', 'UNK', 'Unknown Procedure'),
           ('encounter_type', 'Unknown', NULL, 'Unknown')
)
FROM listed UNION ALL FROM unknown_members ANTI JOIN listed USING (dimension, natural_key)
