SELECT encounter_id, source_patient_id, arrived.patient_id IS NOT NULL AS resolved,
       year(age(encounter_date, arrived.date_of_birth::TIMESTAMP))::INT AS age_at_encounter
FROM facts LEFT JOIN current_patients arrived ON arrived.patient_id = nullif(source_patient_id, -1)
WHERE facts.patient_id = -1
