WITH sides AS (
    SELECT *, 1 AS before, 0 AS after FROM encounters
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, loadable), 0, 1 FROM current_visits
)
SELECT encounter_date::DATE AS admit_date, sum(before)::BIGINT AS rows_before,
       sum(after)::BIGINT AS rows_after, bool_or(before <> after) AS changed
FROM (SELECT * EXCLUDE (before, after), sum(before) AS before, sum(after) AS after
      FROM sides GROUP BY ALL)
GROUP BY ALL
