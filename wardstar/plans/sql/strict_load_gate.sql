WITH tallies (constraint_name, offending_rows, first_offender_id) AS (
    SELECT 'type_not_null', count(*), min(encounter_id)
    FROM encounters WHERE encounter_type IS NULL
    UNION ALL
    SELECT 'admit_date_in_calendar', count(*), min(encounter_id)
    FROM encounters WHERE year(encounter_date) NOT BETWEEN 2023 AND 2027
    UNION ALL
    SELECT 'discharge_date_in_calendar', count(*), min(encounter_id)
    FROM encounters WHERE year(discharge_date) NOT BETWEEN 2023 AND 2027
    UNION ALL
    SELECT 'procedure_date_in_calendar', count(*), min(encounter_procedure_id)
    FROM encounter_procedures
    SEMI JOIN encounters USING (encounter_id) SEMI JOIN procedure_codes USING (procedure_id)
    WHERE year(procedure_date) NOT BETWEEN 2023 AND 2027
)
SELECT *, sum(offending_rows) OVER () = 0 AS published FROM tallies
