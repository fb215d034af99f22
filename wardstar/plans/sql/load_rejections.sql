SELECT 'encounters' AS table_name, encounter_id AS row_id, 'type_not_null' AS rule_name
FROM encounters WHERE encounter_type IS NULL
UNION ALL
SELECT 'encounters', encounter_id, 'admit_date_in_calendar'
FROM encounters WHERE year(encounter_date) NOT BETWEEN 2023 AND 2027
UNION ALL
SELECT 'encounters', encounter_id, 'discharge_date_in_calendar'
FROM encounters WHERE year(discharge_date) NOT BETWEEN 2023 AND 2027
UNION ALL
SELECT 'encounter_procedures', encounter_procedure_id, 'procedure_date_in_calendar'
FROM encounter_procedures WHERE year(procedure_date) NOT BETWEEN 2023 AND 2027
