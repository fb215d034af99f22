WITH copies (table_name, n) AS (
    SELECT 'fact_encounters', 1 FROM fact_ids
    UNION ALL SELECT 'bridge_encounter_diagnoses', 1 FROM fact_diagnoses
    UNION ALL SELECT 'bridge_encounter_procedures', 1 FROM fact_procedures
    UNION ALL SELECT 'encounter_diagnoses', count(*) FROM encounter_diagnoses
              GROUP BY encounter_id, diagnosis_id
    UNION ALL SELECT 'encounter_changes', count(*) FROM encounter_changes GROUP BY encounter_id
    UNION ALL SELECT 'patient_changes', count(*) FROM patient_changes GROUP BY patient_id
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
       repeated_keys = 0 AS passed
FROM unnest(['fact_encounters', 'bridge_encounter_diagnoses', 'bridge_encounter_procedures',
             'encounter_diagnoses', 'encounter_changes', 'patient_changes']) AS audited (table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
