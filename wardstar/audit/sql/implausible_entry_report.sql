SELECT 'encounters' AS table_name, encounter_id AS row_id, 'discharge_before_start' AS finding
FROM encounters WHERE discharge_date < encounter_date
UNION ALL
SELECT 'encounters', encounter_id, 'visit_before_birth'
FROM encounters JOIN patients USING (patient_id) WHERE encounter_date < date_of_birth
UNION ALL
SELECT 'encounter_procedures', encounter_procedure_id, 'procedure_before_visit'
FROM encounter_procedures JOIN encounters USING (encounter_id)
WHERE procedure_date < encounter_date::DATE
UNION ALL
SELECT 'billing', billing_id, 'claim_before_visit'
FROM billing JOIN encounters USING (encounter_id) WHERE claim_date < encounter_date::DATE
UNION ALL
SELECT 'billing', billing_id, 'negative_amount'
FROM billing WHERE least(claim_amount, allowed_amount) < 0
UNION ALL
SELECT 'billing', billing_id, 'allowed_above_billed'
FROM billing WHERE claim_amount >= 0 AND allowed_amount > claim_amount
