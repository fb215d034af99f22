WITH pairs AS (
    SELECT *, min(encounter_count) FILTER (place <= 20) OVER () AS cut
    FROM pair_report WHERE model = 'source'
)
SELECT 20 AS k, count(*) AS pair_count,
       coalesce(list(encounter_count ORDER BY place) FILTER (place <= 20), []) AS top_counts,
       min(cut) AS cut_value,
       count(*) FILTER (encounter_count > cut) AS pairs_above,
       count(*) FILTER (encounter_count = cut) AS pairs_tied,
       20 - pairs_above AS slots_left,
       pairs_tied <= slots_left AS is_unique
FROM pairs
