SELECT encounter_id, admit_date_key, discharge_date_key, patient_id, provider_id, specialty_id,
       department_id, type_name AS encounter_type, 1 AS encounter_count, diagnosis_count,
       procedure_count, claims AS claim_count, claimed AS total_claim_amount,
       revenue AS total_allowed_amount, hours AS length_of_stay_hours,
       year(age(encounter_date, date_of_birth::TIMESTAMP))::INT AS age_at_encounter,
       is_inpatient, readmitted AS is_readmit_30d, days_to_next AS days_to_next_encounter
FROM facts
