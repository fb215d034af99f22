SELECT encounter_id, patient_id AS source_patient_id, admit_date_key, discharge_date_key,
       is_inpatient, readmitted AS is_readmit_30d, days_to_next AS days_to_next_encounter
FROM current_facts
