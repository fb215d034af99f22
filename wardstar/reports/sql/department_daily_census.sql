WITH midnights AS (
    SELECT department_id, encounter_date, discharge_date,
           unnest(generate_series(encounter_date::DATE, discharge_date::DATE, INTERVAL 1 DAY))
               AS night
    FROM facts WHERE is_inpatient
)
SELECT department_id, night::DATE AS census_date, count(*) AS stays_present, capacity,
       if(capacity > 0, (20000 * stays_present + capacity) // (2 * capacity) * 0.01, NULL)
           ::DECIMAL(14, 2) AS occupancy_pct,
       if(capacity > 0, stays_present > capacity, NULL) AS over_capacity
FROM midnights LEFT JOIN (FROM departments WHERE department_id <> -1) USING (department_id)
WHERE night >= encounter_date AND night < discharge_date
GROUP BY department_id, night, capacity
