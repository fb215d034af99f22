SELECT patient_id, change_id IS NOT NULL AS inserted, change_id,
       first_name, last_name, date_of_birth, gender, mrn
FROM patient_states
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST, change_id) = 1
