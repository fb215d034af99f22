WITH diagnoses AS (
    SELECT encounter_id, list(icd10_code ORDER BY lowest, diagnosis_id) AS codes
    FROM (SELECT encounter_id, diagnosis_id, min(diagnosis_sequence) AS lowest
          FROM encounter_diagnoses GROUP BY ALL)
    JOIN diagnosis_codes USING (diagnosis_id)
    WHERE icd10_code IS NOT NULL GROUP BY ALL
),
procedures AS (
    SELECT encounter_id, list(cpt_code ORDER BY procedure_date, encounter_procedure_id) AS codes
    FROM encounter_procedures JOIN procedure_codes USING (procedure_id)
    WHERE cpt_code IS NOT NULL GROUP BY ALL
)
SELECT encounter_id, coalesce(diagnoses.codes, []) AS diagnosis_list,
       coalesce(procedures.codes, []) AS procedure_list,
       list_aggregate(diagnoses.codes, 'string_agg', ',') AS diagnosis_text
FROM encounters LEFT JOIN diagnoses USING (encounter_id) LEFT JOIN procedures USING (encounter_id)
