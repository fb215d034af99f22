SELECT coalesce(diagnosis_id, -1) AS diagnosis_id,
       if(diagnosis_id <> -1, icd10_code, 'UNK') AS icd10_code,
       count(*) AS index_stays, count(*) FILTER (readmitted) AS readmissions,
       ((20000 * readmissions + index_stays) // (2 * index_stays) * 0.01)::DECIMAL(5, 2)
           AS readmission_rate_pct
FROM facts
LEFT JOIN (FROM fact_diagnoses WHERE diagnosis_sequence = 1) USING (encounter_id)
LEFT JOIN diagnosis_codes USING (diagnosis_id)
WHERE is_index GROUP BY 1, 2
