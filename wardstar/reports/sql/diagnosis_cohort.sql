WITH cohort AS (
    SELECT encounter_id, bool_or(diagnosis_sequence = 1) AS is_primary
    FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id)
    WHERE icd10_code = 'VQ10.0' GROUP BY ALL
)
SELECT date_trunc('quarter', month)::DATE AS quarter_start, specialty_id,
       count(*) AS encounter_count, count(*) FILTER (is_primary) AS primary_count,
       count(DISTINCT source_patient_id) AS unique_patients,
       sum(revenue)::DECIMAL(24, 2) AS total_allowed
FROM facts JOIN cohort USING (encounter_id)
GROUP BY ALL
