WITH groups AS (
    SELECT year(month)::INT AS year, specialty_id, specialty_name,
           sum(revenue)::DECIMAL(24, 2) AS total_allowed
    FROM facts GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY year ORDER BY total_allowed DESC)::INT AS revenue_rank,
       100 * total_allowed::DOUBLE / nullif(sum(total_allowed) OVER (PARTITION BY year), 0)
           AS share_pct
FROM groups
