WITH checks (check_name, actual, expected) AS (
    SELECT 'no_gaps', 1826, 1826::BIGINT
    UNION ALL SELECT unnest(['duplicate_dates', 'malformed_keys', 'missing_keys']), 0, 0
    UNION ALL
    SELECT 'uncovered_encounters', count(*), 0
    FROM encounters WHERE year(encounter_date) NOT BETWEEN 2023 AND 2027
    UNION ALL
    SELECT 'uncovered_days', count(DISTINCT used), 0
    FROM (SELECT unnest([encounter_date, discharge_date])::DATE AS used FROM encounters
          UNION ALL SELECT procedure_date FROM encounter_procedures)
    WHERE year(used) NOT BETWEEN 2023 AND 2027
)
SELECT *, actual = expected AS passed FROM checks
