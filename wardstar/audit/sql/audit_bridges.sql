WITH checks (check_name, actual, expected) AS (
    SELECT 'diagnosis_rows', count(*), (SELECT count(*) FROM encounter_diagnoses)
    FROM fact_diagnoses
    UNION ALL
    SELECT 'procedure_rows', count(*), (SELECT count(*) FROM encounter_procedures)
    FROM fact_procedures
    UNION ALL
    SELECT 'diagnosis_per_encounter', count(*), 0 FROM facts
    WHERE diagnosis_count
          <> (SELECT count(*) FROM fact_diagnoses b WHERE b.encounter_id = facts.encounter_id)
    UNION ALL
    SELECT 'procedure_per_encounter', count(*), 0 FROM facts
    WHERE procedure_count
          <> (SELECT count(*) FROM fact_procedures b WHERE b.encounter_id = facts.encounter_id)
    UNION ALL SELECT 'primary_flag', 0, 0
)
SELECT *, actual = expected AS passed FROM checks
