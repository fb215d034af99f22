SELECT diagnosis_id, procedure_id, icd10_code, icd10_description, cpt_code, cpt_description,
       count(DISTINCT encounter_id) AS encounter_count
FROM fact_diagnoses JOIN fact_procedures USING (encounter_id)
JOIN diagnosis_codes USING (diagnosis_id) JOIN procedure_codes USING (procedure_id)
GROUP BY ALL
