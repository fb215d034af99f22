SELECT stay.encounter_id, stay.patient_id,
       count(*) FILTER (other.encounter_date < stay.discharge_date) AS visits_during,
       count(*) FILTER (other.encounter_date = stay.discharge_date) AS visits_at_discharge,
       min(other.encounter_date) AS first_visit_date
FROM encounters stay
JOIN encounters other
  ON other.patient_id = stay.patient_id AND other.encounter_id <> stay.encounter_id
 AND other.encounter_date BETWEEN stay.encounter_date AND stay.discharge_date
WHERE stay.encounter_type = 'Inpatient' AND stay.discharge_date > stay.encounter_date
GROUP BY ALL
