SELECT this.encounter_id, this.patient_id, this.discharge_date,
       later.encounter_id AS next_encounter_id, later.encounter_date AS next_encounter_date,
       later.encounter_type AS next_encounter_type,
       date_sub('day', this.discharge_date, later.encounter_date)::INT AS days_to_next_encounter
FROM encounters this
LEFT JOIN encounters later
       ON later.patient_id = this.patient_id AND later.encounter_id <> this.encounter_id
      AND later.encounter_date > this.discharge_date
QUALIFY row_number() OVER (
    PARTITION BY this.encounter_id ORDER BY later.encounter_date, later.encounter_id) = 1
