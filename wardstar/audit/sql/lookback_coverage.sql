WITH lags AS (
    SELECT 'claims' AS feed, encounter_id, claim_date - encounter_date::DATE AS lag
    FROM billing JOIN encounters USING (encounter_id)
    UNION ALL
    SELECT 'encounter_changes', encounter_id, changed_at::DATE - encounter_date::DATE
    FROM screened WHERE change_id IS NOT NULL
    UNION ALL
    SELECT unnest(['claims', 'encounter_changes']), NULL, NULL
)
SELECT feed, lookback_days, count(lag) AS total_rows,
       count(*) FILTER (lag > lookback_days) AS missed_rows,
       count(DISTINCT encounter_id) FILTER (lag > lookback_days) AS missed_encounters,
       ((20000 * missed_rows + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2)
           AS missed_pct
FROM (SELECT *, unnest([7, 30, 45]) AS lookback_days FROM lags)
GROUP BY feed, lookback_days
