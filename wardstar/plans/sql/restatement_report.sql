WITH versions AS (
    SELECT false AS is_after, month, specialty_id, revenue, readmitted FROM facts
    UNION ALL
    SELECT true, month, specialty_id, revenue, readmitted FROM refreshed_facts
),
measured AS (
    SELECT *, unnest(['encounters', 'revenue', 'readmissions']) AS measure,
           unnest([1, revenue, readmitted::INT]) AS amount
    FROM versions
)
SELECT month, specialty_id, measure,
       sum(if(is_after, 0, amount))::DECIMAL(24, 2) AS value_before,
       sum(if(is_after, amount, 0))::DECIMAL(24, 2) AS value_after,
       (value_after - value_before)::DECIMAL(24, 2) AS difference
FROM measured GROUP BY month, specialty_id, measure HAVING difference <> 0
