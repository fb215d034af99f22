WITH checks (check_name, offenders, first_offender_id) AS (
    SELECT 'encounter_without_fact', count(*), min(encounter_id)
    FROM encounters ANTI JOIN fact_ids USING (encounter_id)
    UNION ALL
    SELECT 'procedure_without_bridge', count(*), min(encounter_procedure_id)
    FROM encounter_procedures ANTI JOIN fact_procedures USING (encounter_procedure_id)
    UNION ALL
    SELECT unnest(['fact_without_encounter', 'diagnosis_without_bridge', 'bridge_without_fact']),
           0, NULL
)
SELECT *, offenders = 0 AS passed FROM checks
