SELECT encounter_id, visit.patient_id, state.patient_id IS NOT NULL AS matched,
       full_name, gender, date_of_birth
FROM encounters visit
LEFT JOIN patient_states state
       ON state.patient_id = visit.patient_id
      AND (changed_at IS NULL OR changed_at <= encounter_date)
QUALIFY row_number() OVER (
    PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
