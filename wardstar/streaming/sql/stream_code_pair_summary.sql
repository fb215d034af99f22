SELECT diagnosis_id, procedure_id, count(DISTINCT encounter_id) AS encounter_count
FROM encounter_diagnoses JOIN encounter_procedures USING (encounter_id)
WHERE diagnosis_id IS NOT NULL AND procedure_id IS NOT NULL
GROUP BY ALL
