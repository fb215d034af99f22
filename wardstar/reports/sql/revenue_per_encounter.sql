WITH groups AS (
    SELECT month, specialty_id, count(*) AS encounter_count,
           sum(revenue)::DECIMAL(24, 2) AS total_allowed
    FROM facts GROUP BY ALL
)
SELECT *,
       (sign(total_allowed) * 0.01
        * ((abs(total_allowed * 200)::BIGINT + encounter_count) // (2 * encounter_count))
       )::DECIMAL(14, 2) AS avg_allowed
FROM groups
