SELECT month, type_name AS encounter_type, count(*) AS encounter_count,
       count(*) FILTER (billed IS NULL) AS never_billed,
       count(*) FILTER (billed AND claims = 0) AS no_payable_claim,
       count(*) FILTER (claims > 0 AND revenue = 0) AS allowed_nothing,
       count(*) FILTER (revenue <> 0) AS with_revenue
FROM facts
LEFT JOIN (SELECT DISTINCT encounter_id, true AS billed FROM billing) USING (encounter_id)
GROUP BY month, type_name
