WITH RECURSIVE stays AS (
    FROM encounters
    WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL
      AND discharge_date >= encounter_date
),
links AS (
    SELECT *,
           (SELECT first(later.encounter_id ORDER BY later.encounter_date, later.encounter_id)
            FROM stays later
            WHERE later.patient_id = this.patient_id AND later.encounter_date > this.discharge_date
              AND later.encounter_date <= this.discharge_date + INTERVAL 720 HOURS) AS next_stay_id
    FROM stays this
),
chains AS (
    SELECT encounter_id, patient_id, next_stay_id, encounter_id AS last_stay_id,
           0 AS links_to_end, discharge_date AS chain_end_date
    FROM links WHERE next_stay_id IS NULL
    UNION ALL
    SELECT links.encounter_id, links.patient_id, links.next_stay_id, last_stay_id,
           links_to_end + 1, chain_end_date
    FROM links JOIN chains ON chains.encounter_id = links.next_stay_id
)
FROM chains
