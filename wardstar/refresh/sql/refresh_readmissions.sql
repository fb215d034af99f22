WITH known AS (
    SELECT encounter_id, patient_id, encounter_date FROM encounters
    UNION ALL
    SELECT encounter_id, patient_id, encounter_date
    FROM current_visits ANTI JOIN encounters USING (encounter_id)
),
recent AS (
    SELECT *,
           (SELECT min(known.encounter_date) FROM known
            WHERE known.patient_id = source_patient_id AND known.encounter_id <> facts.encounter_id
              AND known.encounter_date > discharge_date) AS new_start
    FROM facts WHERE discharge_date >= TIMESTAMP '2025-11-17'
)
SELECT encounter_id, readmitted AS readmit_before,
       is_inpatient AND coalesce(new_start <= discharge_date + INTERVAL 720 HOURS, false)
           AS readmit_after,
       days_to_next AS days_before, date_sub('day', discharge_date, new_start)::INT AS days_after
FROM recent
