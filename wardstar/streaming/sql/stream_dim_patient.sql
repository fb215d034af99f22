SELECT patient_id, first_name, last_name, full_name, date_of_birth, gender, mrn,
       change_id AS last_change_id, changed_at AS last_changed_at
FROM current_patients WHERE patient_id <> -1
