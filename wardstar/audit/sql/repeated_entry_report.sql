SELECT 'encounter' AS entry_kind, min(encounter_id) AS first_id, max(encounter_id) AS last_id,
       count(*) AS copies
FROM encounters WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
GROUP BY patient_id, provider_id, encounter_type, encounter_date, discharge_date, department_id
HAVING count(*) > 1
UNION ALL
SELECT 'diagnosis', min(encounter_diagnosis_id), max(encounter_diagnosis_id), count(*)
FROM encounter_diagnoses WHERE encounter_id IS NOT NULL AND diagnosis_id IS NOT NULL
GROUP BY encounter_id, diagnosis_id HAVING count(*) > 1
UNION ALL
SELECT 'claim', min(billing_id), max(billing_id), count(*)
FROM billing WHERE encounter_id IS NOT NULL
GROUP BY encounter_id, claim_amount, allowed_amount, claim_date, claim_status HAVING count(*) > 1
