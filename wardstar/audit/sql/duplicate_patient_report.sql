SELECT patient_id, min(patient_id) OVER person AS first_patient_id, count(*) OVER person AS records
FROM patients
WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND date_of_birth IS NOT NULL
WINDOW person AS (
    PARTITION BY lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), date_of_birth)
QUALIFY records > 1
