WITH periods AS (
    SELECT *,
           unnest(['month', 'quarter', 'year', 'total']) AS period_level,
           unnest([strftime(encounter_date, '%Y-%m'),
                   year(encounter_date) || '-Q' || quarter(encounter_date),
                   year(encounter_date)::TEXT,
                   'all']) AS name
    FROM facts
)
SELECT period_level, coalesce(name, 'Unknown') AS period, count(*) AS encounter_count,
       sum(diagnosis_count)::BIGINT AS diagnosis_count,
       sum(procedure_count)::BIGINT AS procedure_count,
       sum(claims)::BIGINT AS claim_count,
       sum(claimed)::DECIMAL(24, 2) AS total_claimed,
       sum(revenue)::DECIMAL(24, 2) AS total_allowed
FROM periods GROUP BY ALL
