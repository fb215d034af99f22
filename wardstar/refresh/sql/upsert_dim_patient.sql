SELECT patient_id,
       CASE WHEN was.patient_id IS NULL THEN 'inserted'
            WHEN (was.first_name, was.last_name, was.date_of_birth, was.gender, was.mrn)
                 IS DISTINCT FROM
                 (now.first_name, now.last_name, now.date_of_birth, now.gender, now.mrn)
            THEN 'updated'
            ELSE 'unchanged' END AS action,
       now.first_name, now.last_name, now.full_name, now.date_of_birth, now.gender, now.mrn
FROM current_patients now LEFT JOIN patients was USING (patient_id)
WHERE patient_id <> -1
