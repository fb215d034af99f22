SELECT coalesce(specialties.specialty_id, -1) AS specialty_id, count(*) AS claim_count,
       count(*) FILTER (claim_status = 'Paid') AS paid_claims,
       count(*) FILTER (claim_status = 'Pending') AS pending_claims,
       count(*) FILTER (claim_status = 'Denied') AS denied_claims,
       claim_count - paid_claims - pending_claims - denied_claims AS other_claims,
       ((20000 * denied_claims + claim_count) // (2 * claim_count) * 0.01)::DECIMAL(5, 2)
           AS denial_rate_pct,
       coalesce(sum(allowed_amount) FILTER (claim_status <> 'Denied'), 0)::DECIMAL(24, 2)
           AS payable_allowed,
       coalesce(sum(allowed_amount) FILTER (claim_status = 'Denied'), 0)::DECIMAL(24, 2)
           AS denied_allowed
FROM billing LEFT JOIN encounters USING (encounter_id) LEFT JOIN providers USING (provider_id)
LEFT JOIN specialties USING (specialty_id)
GROUP BY 1
