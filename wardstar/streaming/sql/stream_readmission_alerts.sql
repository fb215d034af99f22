SELECT stay.encounter_id, stay.patient_id, stay.discharge_date,
       min(later.encounter_id) AS return_encounter_id, next_start AS return_date,
       days_to_next AS days_to_return
FROM visits stay
JOIN encounters later
  ON later.patient_id = stay.patient_id AND later.encounter_date = next_start
 AND later.encounter_id <> stay.encounter_id
WHERE readmitted GROUP BY ALL
