WITH inferred AS (
    SELECT source_patient_id AS patient_id, count(*) AS encounter_count
    FROM facts WHERE facts.patient_id = -1 AND source_patient_id <> -1 GROUP BY 1
)
SELECT patient_id, encounter_count, change_id IS NULL AS still_inferred,
       first_name, last_name, full_name, date_of_birth, gender, mrn
FROM inferred LEFT JOIN current_patients USING (patient_id)
