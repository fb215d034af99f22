WITH shares AS (
    SELECT diagnosis_id, (revenue * 100)::BIGINT AS cents,
           count(*) OVER (PARTITION BY encounter_id) AS ways,
           row_number() OVER (
               PARTITION BY encounter_id ORDER BY diagnosis_sequence, diagnosis_id) = 1
               AS is_first
    FROM facts LEFT JOIN fact_diagnoses USING (encounter_id)
)
SELECT coalesce(diagnosis_id, -1) AS diagnosis_id,
       if(diagnosis_id <> -1, icd10_code, 'UNK') AS icd10_code,
       count(*) AS encounter_count,
       (sum(if(is_first, cents - (ways - 1) * (cents // ways), cents // ways))::BIGINT * 0.01)
           ::DECIMAL(24, 2) AS allocated_allowed
FROM shares LEFT JOIN diagnosis_codes USING (diagnosis_id)
GROUP BY ALL
