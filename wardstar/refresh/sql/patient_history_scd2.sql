WITH states AS (
    SELECT *, (first_name, last_name, date_of_birth, gender, mrn) AS attributes
    FROM patient_states
    QUALIFY row_number() OVER (PARTITION BY patient_id, changed_at ORDER BY change_id DESC) = 1
),
openings AS (
    FROM states
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST)
)
SELECT patient_id, (row_number() OVER in_order)::INT AS version_number,
       first_name, last_name, date_of_birth, gender, mrn, changed_at AS valid_from,
       lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW in_order AS (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST)
