WITH pairs AS (
    SELECT *, model = 'star' AS in_star,
           min(encounter_count) FILTER (place <= 20) OVER (PARTITION BY model) AS cut
    FROM pair_report
),
sides AS (
    SELECT count(*) AS having_it, count(*) FILTER (encounter_count > cut) AS having_it_above
    FROM pairs GROUP BY icd10_code, icd10_description, cpt_code, cpt_description, encounter_count
),
checks (check_name, actual, expected) AS (
    SELECT 'row_count', count(*) FILTER (in_star), count(*) FILTER (NOT in_star) FROM pairs
    UNION ALL
    SELECT 'cut_value', coalesce(min(cut) FILTER (in_star), 0),
           coalesce(min(cut) FILTER (NOT in_star), 0)
    FROM pairs
    UNION ALL SELECT 'differences', count(*), 0 FROM sides WHERE having_it = 1
    UNION ALL SELECT 'differences_above_cut', count(*), 0 FROM sides WHERE having_it_above = 1
    UNION ALL
    SELECT 'top_counts_equal',
           (list(encounter_count ORDER BY place) FILTER (in_star) IS NOT DISTINCT FROM
            list(encounter_count ORDER BY place) FILTER (NOT in_star))::INT, 1
    FROM pairs WHERE place <= 20
    UNION ALL SELECT 'not_empty', least(count(*), 1), 1 FROM pairs WHERE NOT in_star
)
SELECT *, actual = expected AS passed FROM checks
