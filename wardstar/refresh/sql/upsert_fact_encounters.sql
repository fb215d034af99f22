SELECT encounter_id,
       if(encounter_id IN (FROM fact_ids), 'overwritten', 'inserted') AS action,
       admit_date_key, discharge_date_key, coalesce(patients.patient_id, -1) AS patient_id,
       type_name AS encounter_type,
       (SELECT count(*) FROM encounter_diagnoses c WHERE c.encounter_id = fact.encounter_id)::INT
           AS diagnosis_count,
       readmitted AS is_readmit_30d
FROM current_facts fact LEFT JOIN patients USING (patient_id)
