SELECT encounter_id,
       facts.is_inpatient AS stored_inpatient, current_facts.is_inpatient AS source_inpatient,
       facts.readmitted AS stored_readmit, current_facts.readmitted AS source_readmit
FROM facts JOIN current_facts USING (encounter_id)
WHERE stored_inpatient <> source_inpatient OR stored_readmit <> source_readmit
